"""Tests for fingerprint similarity of each document to its edited copy and the next one by ID."""

from collections import Counter

import pytest
from pyspark.sql.functions import concat

from rollbook.llm.sensitivity import compare_with_edits
from tests.llm.corpora import edge_case_documents, make_documents_df, generate_prose

PLAIN_DOCUMENTS = [(7 * n % 300, generate_prose(n, 120), "s") for n in range(300)]
EDGE_CASE_DOCUMENTS = [
    (2**62 + n, text, "s") for n, (_, text, _) in enumerate(edge_case_documents())
]


def compare(spark, data):
    return compare_with_edits(
        make_documents_df(spark, data),
        lambda text, next_text: concat(text, next_text.substr(1, 40)),
    )


def agreement_rate(left, right):
    return sum(a == b for a, b in zip(left, right, strict=True)) / len(left)


@pytest.mark.parametrize(
    "data",
    [PLAIN_DOCUMENTS, EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:1], []],
    ids=["plain", "odd", "one", "empty"],
)
def test_compares_each_document_with_edited_copy_and_next_document(spark, data):
    texts = sorted((doc_id, text or "") for doc_id, text, _ in data)
    report = compare(spark, data).orderBy("doc_id").collect()
    fingerprints = {}
    assert [(row.doc_id, row.text) for row in report] == texts
    for row, next_row in zip(report, report[1:] + report[:1], strict=True):
        assert row.edited == row.text + next_row.text[:40]
        assert row.fingerprint == fingerprints.setdefault(row.text, row.fingerprint)
        assert row.edited_fingerprint == fingerprints.setdefault(
            row.edited, row.edited_fingerprint
        )
        assert row.near_edited == agreement_rate(
            row.fingerprint, row.edited_fingerprint
        )
        assert row.near_next == agreement_rate(row.fingerprint, next_row.fingerprint)
        assert data is not PLAIN_DOCUMENTS or row.near_edited > 0.5 > row.near_next


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    report = compare(spark, edge_case_documents()).collect()
    assert Counter(row.doc_id for row in report) == Counter(
        row[0] for row in edge_case_documents()
    )
    assert all(None not in row[1:] for row in report)
