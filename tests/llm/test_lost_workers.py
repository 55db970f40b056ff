"""Tests that operators stay correct when shuffle output is repeatedly lost and recomputed."""

import pytest

from rollbook.llm import lines, queries, simhash
from tests.llm import test_lines, test_mixing, test_simhash, test_substrings, test_top_k
from tests.llm.corpora import make_documents_df, generate_prose
from tests.support import assert_rows, losing_shuffles

# Groups of duplicates across several sites. Each document ends in one of three shared lines.
DUPLICATE_DOCUMENTS = [
    (
        n,
        f"{generate_prose(n % 21, 60)}\n{generate_prose(100 + n % 3, 20)}",
        f"site{n % 5}",
    )
    for n in range(60)
]


@pytest.fixture
def shaky(spark):
    with losing_shuffles(spark):
        yield spark


def test_line_dedup(shaky):
    cleaned = lines.remove_boilerplate(make_documents_df(shaky, DUPLICATE_DOCUMENTS), 4)
    assert_rows(cleaned, test_lines.brute_force(DUPLICATE_DOCUMENTS, 4))


def test_near_duplicates(shaky):
    components = simhash.find_near_duplicates(
        make_documents_df(shaky, DUPLICATE_DOCUMENTS)
    ).select("doc_id", "component_id")
    assert_rows(
        components,
        [
            (doc_id, component_id)
            for doc_id, _, component_id in test_simhash.brute_force(DUPLICATE_DOCUMENTS)
        ],
    )


def test_repeated_substrings(shaky):
    test_substrings.assert_matches_brute_force(
        shaky, DUPLICATE_DOCUMENTS, shard_bytes=1500
    )


def test_source_mix(shaky, tmp_path):
    make_documents_df(shaky, DUPLICATE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    test_mixing.check_report(
        queries.source_mix(shaky, str(tmp_path)).collect(), DUPLICATE_DOCUMENTS
    )


def test_top_k_search(shaky):
    vectors = [(n, [n % 7 - 3, n % 5]) for n in range(50)]
    test_top_k.check(shaky, vectors[:10], vectors, 3)
