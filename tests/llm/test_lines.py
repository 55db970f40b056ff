"""Tests for boilerplate removal against exact distinct site counts."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from rollbook.llm import queries, queries_sql
from rollbook.llm.lines import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    edge_case_documents,
    query_corpus,
    make_documents_df,
)
from tests.support import assert_rows


def brute_force(data, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, source in data:
        for line in (text or "").encode().split(b"\n"):
            if line.strip() and source is not None:
                sites_by_line[line.strip()].add(source)
    for doc_id, text, source in data:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        ]
        yield doc_id, text and "\n".join(
            retained_lines
        ), source, *COLLIDING_COLUMNS, len(lines) - len(retained_lines)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    data = [
        (n, f"Sign in\n\nstory {n}\n  Sign in\r\nhouse style", "big") for n in range(40)
    ]
    data += [
        (50, "Sign in", "b"),
        (51, "own\nSign in\n", "c"),
        (52, "house style\nSign in", None),
    ]
    data += [(53, "house style\n" * 50_000 + "Sign in\n" * 50_000, "b")]
    assert_rows(
        remove_boilerplate(make_documents_df(spark, data), 3), brute_force(data, 3)
    )


@pytest.mark.parametrize("data", [edge_case_documents(), []], ids=["awkward", "empty"])
def test_matches_brute_force_on_edge_cases(spark, data):
    assert_rows(
        remove_boilerplate(make_documents_df(spark, data), 2), brute_force(data, 2)
    )


def test_spare_mirrors_preserves_mirrored_documents(spark):
    data = [(1, "a\nb", "x"), (2, "a\nb", "y"), (3, "a\nown", "z")]
    result = remove_boilerplate(make_documents_df(spark, data), 2, spare_mirrors=True)
    assert_rows(result.select("doc_id", "text"), [(1, "a\nb"), (2, "a\nb"), (3, "own")])


def test_mirror_detection_ignores_blank_lines(spark):
    data = [
        (1, "a\n \r\n\nb\n", "x"),
        (2, "b\n\na\nown", "y"),
        (3, " \n", "y"),
        (4, None, "y"),
    ]
    result = remove_boilerplate(
        make_documents_df(spark, data), 2, spare_mirrors=True, count_as="rest"
    )
    expected = [(data[0][1], 0), ("\nown", 2), (" \n", 0), (None, 0)]
    assert_rows(result.select("text", "rest"), expected)


def test_threshold_is_exact_despite_sketch_error(spark):
    line_ids = spark.range(1, 900).select(col("id").alias("line"))
    line_sites = line_ids.withColumn("site", explode(sequence(lit(1), "line")))
    salted = line_sites.withColumn("site", xxhash64("line", "site"))
    assert_rows(
        find_boilerplate_lines(salted, 400, sketch_bits=7),
        [(n,) for n in range(400, 900)],
    )


def test_report_matches_duckdb_on_sample_data(spark, sample):
    folder = sample / "sf0.01"
    expected = query_corpus(folder, queries_sql.TEXTS_WITHOUT_BOILERPLATE)
    assert_rows(queries.texts_without_boilerplate(spark, str(folder)), expected)
