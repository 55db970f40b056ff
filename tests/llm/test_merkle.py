"""Tests for Merkle manifest construction against a serial reference, and for verification."""

import pytest
from pyspark.sql.functions import spark_partition_id

from rollbook.llm.merkle import build_manifest, find_missing_documents, verify_documents
from rollbook.session import TASK_ROWS_KEY
from tests.llm.corpora import edge_case_documents, make_documents_df
from tests.llm.trees import expected_manifest
from tests.support import assert_rows, losing_shuffles, rows, session_with

COLUMNS = ("doc_id", "source", "text")


def check_manifest(spark, data, fan_out=3, **options):
    manifest = build_manifest(
        make_documents_df(spark, data), COLUMNS, fan_out, **options
    )
    actual = [
        (
            row.doc_id,
            row.source,
            row.leaf,
            row.subroot,
            row.root,
            list(map(tuple, row.proof)),
        )
        for row in sorted(manifest.collect(), key=lambda row: row.position)
    ]
    expected = expected_manifest(
        [(doc_id, source, text) for doc_id, text, source in data], fan_out
    )
    assert actual == [(*row[:2], *rest) for row, *rest in expected]
    return manifest


@pytest.mark.parametrize(
    "data",
    [edge_case_documents(), edge_case_documents()[:1], []],
    ids=["awkward", "one", "empty"],
)
def test_builds_and_verifies_manifest_for_edge_cases(spark, data):
    verification_df = verify_documents(
        make_documents_df(spark, data), check_manifest(spark, data), COLUMNS
    )
    assert_rows(
        rows(verification_df, "doc_id", "verified"), [(row[0], True) for row in data]
    )


@pytest.mark.parametrize(("fan_out", "block_nodes"), [(3, 9), (2, 8), (5, 1024)])
def test_multi_tier_manifest_handles_skewed_sources(spark, fan_out, block_nodes):
    sources = ["\uffff", "🙂", "é", "Z", *(f"s{size}" for size in range(8))]
    sizes = dict(zip(sources, [1, 2, 3, 4, 8, 9, 10, 27, 28, 81, 82, 244], strict=True))
    data = [
        (7 * n - 50, f"text {n}", source)
        for source, size in sizes.items()
        for n in range(size)
    ]
    check_manifest(spark, data, fan_out, block_nodes=block_nodes)


def test_stored_manifest_detects_changed_new_and_missing_documents(spark, tmp_path):
    data = [(n, f"text {n}", "ab"[n % 2]) for n in range(8)] + [
        (0, "namesake", "a"),
        (8, "", "a"),
    ]
    build_manifest(make_documents_df(spark, data), COLUMNS).write.parquet(
        f"{tmp_path}/manifest"
    )
    manifest = spark.read.parquet(f"{tmp_path}/manifest")
    # These rows are corrupted on purpose.
    changed = [
        (0, "namesakf", "a"),
        (5, "text 5", "a"),
        (8, None, "a"),
        (99, "new", "b"),
    ]
    current_df = make_documents_df(spark, data[:5] + changed)
    expected = [(row[0], True) for row in data[:5]] + [
        (row[0], False) for row in changed
    ]
    assert_rows(
        rows(verify_documents(current_df, manifest, COLUMNS), "doc_id", "verified"),
        expected,
    )
    assert_rows(
        rows(find_missing_documents(current_df, manifest), "doc_id"), [(6,), (7,)]
    )


def test_verification_avoids_skew_from_duplicate_and_unmatched_rows(spark, tmp_path):
    data = [(n, f"text {n}", "a") for n in range(1_000)] + [(7, "text 7", "a")] * 1_000
    build_manifest(make_documents_df(spark, data), COLUMNS).write.parquet(
        f"{tmp_path}/manifest"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = session_with(spark, shuffle_join_conf | {TASK_ROWS_KEY: 10})
    current_df = make_documents_df(
        session, data + [(-n, "new", "a") for n in range(1, 1_001)]
    )
    verification_df = verify_documents(
        current_df, session.read.parquet(f"{tmp_path}/manifest"), COLUMNS
    )
    assert rows(verification_df, "verified") == {(True,): 2_000, (False,): 1_000}
    assert max(rows(verification_df, spark_partition_id()).values()) < 600


def test_manifest_is_correct_after_shuffle_data_loss(spark):
    data = [(n, f"text {n}", "aab"[n % 3]) for n in range(100)] + edge_case_documents()
    with losing_shuffles(spark):
        check_manifest(spark, data, block_nodes=9)


def test_rejects_fan_out_below_two(spark):
    with pytest.raises(ValueError):
        build_manifest(make_documents_df(spark, []), COLUMNS, fan_out=1)
