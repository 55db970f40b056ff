"""Tests for key generation, bulk mutations, counters and simple read operators."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from rollbook.operators import mutate
from rollbook.operators.counters import adjust_child_counts, recount_children
from rollbook.operators.export import export_insert_statements
from rollbook.operators.generate import generate_random_rows
from rollbook.operators.keys import (
    assign_identity,
    fill_missing_ids,
    find_used_id_ranges,
)
from rollbook.operators.numbering import number_rows
from rollbook.operators.selection import (
    count_where,
    filter_rows,
    lookup_by_key,
    parity_balance,
)
from rollbook.scratch import materialize
from rollbook.session import TASK_ROWS_KEY
from rollbook.tables import VALUES
from tests.support import assert_rows, make_df, rows, session_with, work_done

REQUEST_SCHEMA = "n bigint, id bigint, val int"


@pytest.fixture
def values(spark):
    return make_df(spark, "id bigint, val int", [(1, 3), (2, 9), (3, None)])


def test_row_numbers_are_gapless_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5_000).repartition(7)
    predicate = when(col("id") % 2 == 0, col("id") % 10 != 0)
    numbered_df, next_start = number_rows(
        df, "n", [desc("id")], start=2**40, where=predicate
    )
    matching_keys = [key for key in range(4_998, 0, -2) if key % 10]
    expected_numbers = {key: 2**40 + offset for offset, key in enumerate(matching_keys)}
    assert_rows(numbered_df, [(key, expected_numbers.get(key)) for key in range(5_000)])
    assert next_start == 2**40 + len(matching_keys)


def test_explicit_ids_do_not_advance_sequence(spark):
    df = make_df(spark, "n int, id bigint", [(3, None), (2, 133), (1, None)])
    filled_df, next_start = fill_missing_ids(df, "id", "n")
    assert_rows(filled_df, [(1, 1), (2, 133), (3, 2)])
    assert next_start == 3


def test_identity_is_generated_only_when_column_is_omitted(spark):
    generated_df, next_start = assign_identity(
        make_df(spark, "n int", [(8,), (5,)]), "id", ["n"], 10
    )
    assert_rows(generated_df, [(10, 5), (11, 8)])
    assert next_start == 12
    assert_rows(assign_identity(generated_df, "id", ["n"]).rows, [(10, 5), (11, 8)])
    with pytest.raises(PySparkException, match="cannot be null"):
        assign_identity(make_df(spark, "id bigint", [(None,)]), "id", []).rows.collect()


def test_finds_used_id_ranges_across_slices(cramped):
    used_ids = [2, *range(12, 200), 201, *range(300, 450)]
    ids_df = make_df(
        cramped,
        "name string, id bigint, next bigint",
        [("s", key, 10) for key in used_ids],
    )
    expected = [("s", 12, 199, 2), ("s", 201, 201, 3), ("s", 300, 449, 101)]
    assert_rows(find_used_id_ranges(ids_df, "name", "id", "next"), expected)


@pytest.mark.parametrize(("count", "gap"), [(0, 1), (20, 1), (600, 1), (600, 10**15)])
def test_finds_used_id_ranges_for_small_dense_and_sparse_inputs(spark, count, gap):
    used_ids = [(i - count // 4) * gap for i in range(count) if i % 7]
    used_ids += [*used_ids[::11], *used_ids[-1:] * 3]
    starts = {"s": -count // 8, None: 5, "unset": None}
    input_rows = [
        (name, key, start)
        for name, start in starts.items()
        for key in [*used_ids, None]
    ]
    id_ranges = {}
    for name in ("s", None):
        for index, key in enumerate(
            sorted(key for key in used_ids if key >= starts[name])
        ):
            id_ranges.setdefault((name, key - index - starts[name]), []).append(key)

    ids_df = make_df(
        session_with(spark, {TASK_ROWS_KEY: 80}),
        "name string, id bigint, next bigint",
        input_rows,
    )
    expected = [
        (name, min(keys), max(keys), free_count)
        for (name, free_count), keys in id_ranges.items()
    ]
    assert_rows(find_used_id_ranges(ids_df, "name", "id", "next"), expected)


def test_many_ids_ahead_of_sequence_need_one_scan_and_no_slicing(spark):
    session = session_with(spark, {TASK_ROWS_KEY: 1_000})
    ids_df = materialize(
        session.range(100_000).selectExpr("'s' AS name", "id", "95000L AS next")
    )
    with work_done(session) as metrics:
        assert_rows(
            find_used_id_ranges(ids_df, "name", "id", "next"),
            [("s", 95_000, 99_999, 0)],
        )
    assert metrics["read"] < 120_000 and metrics["jobs"] < 15


def test_duplicate_generated_key_still_advances_sequence(spark):
    existing_df = make_df(spark, VALUES.schema, [(5, None)])
    new_df = make_df(spark, "n int, val int", [(1, 10), (2, 20)])
    (table_df, outcomes_df), next_start = mutate.insert_rows(
        existing_df, new_df, VALUES, "n", start=5
    )
    assert_rows(table_df, [(5, None), (6, 20)])
    assert_rows(
        rows(outcomes_df, "id", "status"), [(5, "duplicate_id"), (6, "inserted")]
    )
    assert next_start == 7


def test_last_update_wins_even_when_it_sets_null(spark, values):
    requests_df = make_df(
        spark, REQUEST_SCHEMA, [(2, 1, None), (1, 1, 5), (3, 7, 1), (4, None, 1)]
    )
    table_df, outcomes_df = mutate.update_by_key(values, requests_df, "id", "n")
    assert_rows(table_df, [(1, None), (2, 9), (3, None)])
    expected_statuses = [
        (1, "updated"),
        (2, "updated"),
        (3, "not_found"),
        (4, "not_found"),
    ]
    assert_rows(rows(outcomes_df, "n", "status"), expected_statuses)


def test_assignments_use_pre_update_values(values):
    assignments = {"id": col("val"), "val": col("id")}
    updated_df = mutate.update_where(values, col("val") > 5, assignments, flag="hit")
    assert_rows(updated_df, [(1, 3, False), (9, 2, True), (3, None, False)])


def test_update_key_allows_swaps_and_flags_duplicates(spark, values):
    def apply_key_changes(*key_pairs):
        changes_df = make_df(spark, "old bigint, new bigint", key_pairs)
        return mutate.update_key(values, changes_df, "id", "old", "new")

    unchanged_row = (3, 3, None, False)
    assert_rows(
        apply_key_changes((1, 2), (2, 1), (8, 3)),
        [(1, 2, 3, False), (2, 1, 9, False), unchanged_row],
    )
    assert_rows(
        apply_key_changes((1, 2)), [(1, 2, 3, True), (2, 2, 9, True), unchanged_row]
    )


def test_repeated_delete_reports_not_found(spark, values):
    requests_df = make_df(
        spark, REQUEST_SCHEMA, [(2, 1, None), (1, 1, None), (3, None, None)]
    )
    table_df, outcomes_df = mutate.delete_by_key(values, requests_df, "id", "n")
    assert_rows(table_df, [(2, 9), (3, None)])
    expected_statuses = [
        (1, "deleted", 3),
        (2, "not_found", None),
        (3, "not_found", None),
    ]
    assert_rows(rows(outcomes_df, "n", "status", "removed.val"), expected_statuses)


def test_null_predicate_neither_deletes_nor_selects_rows(values):
    assert_rows(mutate.delete_where(values, col("val") > 5), [(1, 3), (3, None)])
    assert_rows(mutate.delete_where(values), [])
    assert_rows(filter_rows(values, col("val") > 5, ["id"]), [(2,)])
    assert_rows(
        count_where(values, {"big": col("val") > 5, "none": lit(False)}), [(1, 0)]
    )


def test_cascade_delete_preserves_existing_orphans(spark):
    parent_df = make_df(spark, "id int", [(1,), (2,)])
    child_df = make_df(spark, "id int, owner int", [(10, 1), (11, 2), (12, 404)])
    keys_df = make_df(spark, "id int", [(1,), (1,), (404,), (None,)])
    result = mutate.cascade_delete(parent_df, child_df, keys_df, "id", "owner")
    assert_rows(result.parent, [(2,)])
    assert_rows(result.child, [(11, 2), (12, 404)])
    assert_rows(result.removed, [(10, 1)])


def test_incremental_counts_match_full_recount(spark):
    parent_changes = [(1, 1), (2, 3), (1, None), (None, 3), (404, 2), (3, 404)]
    children_df = make_df(spark, "before bigint, after bigint", parent_changes)
    initial_df = recount_children(
        spark.range(1, 5), children_df, "id", "before", "size"
    )
    adjusted_df = adjust_child_counts(
        initial_df, children_df, "id", "size", "before", "after"
    )
    assert_rows(adjusted_df, [(1, 1, -1), (2, 1, 0), (3, 2, 1), (4, 0, 0)])
    recounted_df = recount_children(initial_df, children_df, "id", "after", "size")
    assert rows(adjusted_df, "id", "size") == rows(recounted_df)


def test_lookup_and_export_find_row_with_null_value(spark, values):
    keys_df = make_df(spark, "id bigint", [(3,), (7,), (None,)])
    expected = [(3, True, None), (7, False, None), (None, False, None)]
    assert_rows(lookup_by_key(values, keys_df, "id"), expected)
    assert_rows(
        rows(export_insert_statements(values, "MyTable", "id", keys_df), "statement"),
        [
            ("INSERT INTO MyTable (id, val) VALUES (3, NULL);",),
            ("Error: ID 7 not found in MyTable.",),
            ("Error: ID  not found in MyTable.",),
        ],
    )


@pytest.mark.parametrize(
    ("numbers", "balance"),
    [
        (["2", "4", "1"], (2, 1, "TRUE")),
        (["-3", "2.5", "2"], (1, 2, "FALSE")),
        (["9999999999999999", "0", None], (1, 1, "EQUAL")),
        ([], (0, 0, "EQUAL")),
    ],
)
def test_parity_balance_compares_even_and_odd_counts(spark, numbers, balance):
    df = make_df(
        spark, "val decimal(18,2)", [(text and Decimal(text),) for text in numbers]
    )
    assert_rows(parity_balance(df, "val"), [balance])


def test_random_values_are_uniform_independent_and_seeded(spark):
    values = generate_random_rows(spark).toPandas().set_index("id").sort_index()["val"]
    assert list(values.index) == list(range(1, 10_001))
    assert (values.sum(), values.min(), values.max()) == (50_055_257, 4, 9_998)
    assert (
        ((values - 1) // 1_000).value_counts(normalize=True) - 0.1
    ).abs().max() < 0.025
    assert abs(values.autocorr()) < 0.05
    assert (
        generate_random_rows(spark, seed=7).agg(F.sum("val")).first()[0] != values.sum()
    )
