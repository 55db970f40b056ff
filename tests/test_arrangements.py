"""Storage layouts reduce scans and shuffles for key and time-range queries, with equal results."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from rollbook.operators import key_cover
from rollbook.operators.key_cover import KeyCover, build_key_cover
from rollbook.operators.mutate import update_by_key
from rollbook.operators.selection import lookup_by_key
from rollbook.plans import changelog, storage, values
from rollbook.sources.catalog import Catalog
from rollbook.sources.runs import write_table
from rollbook.tables import GROUPS, LOG, VALUES
from tests.datasets import SENT_AT
from tests.expectations import expected_rows
from tests.support import (
    assert_rows,
    make_df,
    explain_plan,
    rows,
    session_with,
    work_done,
)

MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"
EXTREME_KEYS = [-(2**63), -5, 0, 1, 2, 300, 2**40, 2**63 - 1]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(-50, 50)), st.integers(1, 5))
def test_ranges_cover_all_keys_and_exclude_largest_gaps(keys, max_ranges):
    sorted_keys = sorted(keys)
    ranges = KeyCover([(key, key) for key in sorted_keys]).ranges(max_ranges)
    covered = {key for low, high in ranges for key in range(low, high + 1)}
    gaps = sorted(
        (high - low - 1 for low, high in zip(sorted_keys, sorted_keys[1:])),
        reverse=True,
    )
    assert keys <= covered and len(ranges) <= max_ranges
    assert len(covered) == len(keys) + sum(gaps[max_ranges - 1 :])


@pytest.mark.parametrize("limit", [100, 4])
def test_key_cover_respects_span_limit_and_includes_all_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(key_cover, "MAX_SPANS", limit)
    keys = make_df(spark, "k bigint", [(key,) for key in [*EXTREME_KEYS, 1, None]])
    cover = build_key_cover(keys, "k")
    assert len(cover.spans) <= limit
    assert_rows(
        keys.filter(cover.condition("k")), [(key,) for key in [*EXTREME_KEYS, 1]]
    )
    assert keys.filter(build_key_cover(keys.limit(0), "k").condition("k")).isEmpty()


def test_key_lookup_skips_files_using_bloom_filters(spark, tmp_path):
    # Each of the 40 files spans the whole key range, so min/max statistics cannot prune any.
    key = (col("id") % 10_000 * 40 + floor(col("id") / 10_000)) * 2
    table = spark.range(0, 400_000, 1, 40).select(
        key.alias("id"), col("id").alias("val")
    )
    lookup_keys = make_df(
        spark, "id bigint", [(400_000,), (400_002,), (400_003,), (None,)]
    )
    expected = [(400_000, True, 5_000), (400_002, True, 15_000), (400_003, False, None)]
    rows_read = {}
    for bloom_key in ("id", None):
        write_table(table, f"{tmp_path}/{bloom_key}", key=bloom_key)
        stored = spark.read.parquet(f"{tmp_path}/{bloom_key}")
        with work_done(spark) as metrics:
            assert_rows(
                lookup_by_key(stored, lookup_keys, "id"),
                [*expected, (None, False, None)],
            )
        rows_read[bloom_key] = metrics["read"]
    assert rows_read == {"id": 20_000, None: 400_000}


def test_lookup_supports_non_integer_keys(spark):
    table = make_df(spark, "k string, v int", [("a", 1), ("b", 2)])
    result = lookup_by_key(table, make_df(spark, "k string", [("b",), ("c",)]), "k")
    assert_rows(result, [("b", True, 2), ("c", False, None)])


def test_update_by_key_does_not_shuffle_bucketed_table(spark, make_source, tmp_path):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    operations = [("INSERT", -1, 7), ("UPDATE", 5, None), ("UPDATE", -1, 8)]
    requests = [
        (number, *operation, SENT_AT) for number, operation in enumerate(operations)
    ]
    source = make_source(
        mytable=[(key, 1) for key in range(20_000)], value_requests=requests
    )
    bucketed, inserted, updated = (
        f"{tmp_path}/it's version {n}, today" for n in range(3)
    )
    storage.store_in_buckets(session, source, bucketed, buckets=4)
    values.insert_values(session, [bucketed, source], inserted)
    with work_done(session) as metrics:
        values.update_values(session, [inserted, source], updated)
    assert metrics["shuffled"] < 50

    table = Catalog(session, updated).read(VALUES)
    assert_rows(table, (dict.fromkeys(range(20_000), 1) | {5: None, -1: 8}).items())
    assert len(table.inputFiles()) == 4
    assert not any(
        entry.name.startswith("rollbook_") for entry in session.catalog.listTables()
    )

    changes = make_df(session, "number int, id bigint, val decimal(18,2)", [(1, 6, 2)])
    plan = explain_plan(update_by_key(table, changes, "id", "number").table, "simple")
    bucketed_side = [
        line for line in plan.splitlines() if line.lstrip().startswith(":")
    ]
    assert "SortMergeJoin" in plan and "Bucketed: true" in bucketed_side[-1]
    assert not any("Exchange" in line for line in bucketed_side)


def test_bucketed_write_rejects_existing_path_and_missing_key(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), key="id", buckets=2)
    with pytest.raises(ValueError, match="need a key"):
        write_table(spark.range(1), f"{tmp_path}/new", buckets=2)


@pytest.mark.parametrize(
    "arrange", [storage.store_in_buckets, storage.store_in_key_ranges]
)
def test_ordered_requests_produce_same_table_for_each_layout(
    spark, tangled, target, arrange
):
    session = session_with(spark, {MAX_RECORDS_PER_FILE_KEY: 5})
    arrange(session, tangled, target)
    result = values.apply_value_requests(session, [target, tangled])
    assert_rows(result, expected_rows(values.apply_value_requests, tangled))


def test_appended_rows_are_readable_and_merged_into_key_ranges(
    spark, make_source, tmp_path
):
    session = session_with(spark, {MAX_RECORDS_PER_FILE_KEY: 100})
    table = [(key, 1) for key in range(0, 2_000, 2)]
    requests = [(1, "INSERT", 501, 2, SENT_AT), (2, "INSERT", -9, 2, SENT_AT)]
    source = make_source(mytable=table, value_requests=requests)
    clustered, appended, reclustered = (
        f"{tmp_path}/version {number}" for number in range(3)
    )
    storage.store_in_key_ranges(session, source, clustered)
    values.insert_values(session, [clustered, source], appended)
    storage.store_in_key_ranges(session, appended, reclustered)

    lookup_keys = make_df(session, "id bigint", [(501,), (502,), (503,)])
    for version in (appended, reclustered):
        result = Catalog(session, version).read_keys(VALUES, lookup_keys)
        assert_rows(result, [(501, 2), (502, 1)])
    assert len(result.inputFiles()) == 1
    before, after = (
        Catalog(session, path).layout(VALUES) for path in (clustered, reclustered)
    )
    assert (
        len(before.parts) == 10 and len(before.parts.keys() & after.parts.keys()) == 8
    )
    assert_rows(Catalog(session, reclustered).read(VALUES), [*table, (501, 2), (-9, 2)])


def test_unique_name_lookup_prunes_other_key_ranges(spark, make_source, target):
    session = session_with(spark, {MAX_RECORDS_PER_FILE_KEY: 500})
    source = make_source(
        study_groups=[(key, f"Группа {key}", 0) for key in range(10_000)]
    )
    storage.store_in_key_ranges(session, source, target)
    with work_done(session) as metrics:
        names = make_df(
            session, "name string", [("ГРУППА 777",), ("unknown",), (None,)]
        )
        assert_rows(
            Catalog(session, target).read_names(GROUPS, names), [(777, "Группа 777", 0)]
        )
    assert metrics["read"] == 500


def test_one_hour_filter_scans_only_part_of_day_partition(spark, tmp_path, target):
    # The queried hour falls in a DST gap in the session time zone, and the entries are unsorted.
    entries = spark.range(432_000).selectExpr(
        "id",
        "'DELETE' AS action",
        "id AS old_student_id",
        """TIMESTAMP_NTZ '2025-03-09' + id * 7919 % 432000 * INTERVAL 0.2 SECOND AS action_date""",
    )
    write_table(entries, f"{tmp_path}/source/{LOG.name}.parquet")
    changelog.store_log_by_day(spark, f"{tmp_path}/source", target)
    period = datetime(2025, 3, 9, 2, 0, 0, 400_000), datetime(
        2025, 3, 9, 3, 0, 0, 400_000
    )
    with work_done(spark) as metrics:
        actual = rows(changelog.filter_log_entries(spark, target, *period), "id")
    assert actual == rows(
        changelog.filter_log_entries(spark, f"{tmp_path}/source", *period), "id"
    )
    assert actual.total() == 18_000 and metrics["read"] <= 60_000
