"""Key-range digests detect every change and avoid shuffling unchanged ranges."""

import pytest
from pyspark.sql.functions import col, lit, when

from rollbook.operators import digests
from rollbook.operators.changes import capture_changes, compare_rows
from tests.support import assert_rows, make_df, rows, session_with, work_done

NUM_ROWS = 1_000_000


def test_shuffle_size_scales_with_change_count(spark):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    before = session.range(0, NUM_ROWS, 1, 4).select(
        (col("id") * 7_919 % NUM_ROWS).alias("id")
    )
    before = before.withColumn("val", col("id") % 9)
    shuffled = {}
    for num_changes in (0, 10, 100):
        is_changed = (col("id") % 10_000 == 0) & (col("id") < num_changes * 10_000)
        after = before.withColumn("val", when(~is_changed, col("val")))
        with work_done(session) as metrics:
            actual = rows(capture_changes(before, after), "action", "new_id")
        assert_rows(
            actual, [("UPDATE", number * 10_000) for number in range(num_changes)]
        )
        shuffled[num_changes] = metrics["shuffled"]
    per_change = 2 << digests.RANGE_BITS
    assert shuffled[0] < 2 * NUM_ROWS / 50
    assert [shuffled[n] - shuffled[0] for n in (10, 100)] == [
        10 * per_change,
        100 * per_change,
    ]


NEAR_IDENTICAL_CASES = {
    "a value moves to the next column": (
        "k bigint, a int, b int",
        [(1, 5, None)],
        [(1, None, 5)],
    ),
    "a letter moves": (
        "k bigint, a string, b string",
        [(1, "xy", "")],
        [(1, "x", "y")],
    ),
    "empty text becomes null": ("k int, a string", [(-1, "")], [(-1, None)]),
    "two rows swap values": ("k bigint, a int", [(1, 5), (2, 6)], [(1, 6), (2, 5)]),
    "a null moves in a list": (
        "k string, a array<int>",
        [("x", [1, None])],
        [("x", [None, 1])],
    ),
    "all rows go": ("k bigint, a int", [(-(2**63), 1), (2**63 - 1, 1)], []),
}


@pytest.mark.parametrize("case", NEAR_IDENTICAL_CASES)
def test_detects_changes_that_collide_under_naive_hashing(spark, case):
    schema, *states = NEAR_IDENTICAL_CASES[case]
    before, after = (make_df(spark, schema, state) for state in states)
    actual, expected = (
        diff_fn(before, after, "k") for diff_fn in (capture_changes, compare_rows)
    )
    assert sorted(actual.collect()) == sorted(expected.collect()) != []


def test_detects_all_changes_when_ranges_share_a_digest(spark, monkeypatch):
    monkeypatch.setattr(digests, "MAX_DIGESTS", 4)
    before = spark.range(-3_000, 3_000).withColumn("val", lit(1))
    added = make_df(spark, "id bigint, val int", [(9_000, 1)])
    after = before.filter("id NOT IN (-1024, 1024)").union(added)
    changes = [
        ("DELETE", -1_024, None),
        ("DELETE", 1_024, None),
        ("INSERT", None, 9_000),
    ]
    assert_rows(
        rows(capture_changes(before, after), "action", "old_id", "new_id"), changes
    )
    ranges = [(-1_024, -769, 256, 255), (1_024, 1_279, 256, 255), (8_960, 9_215, 0, 1)]
    assert_rows(digests.find_mismatched_ranges(before, after, "id"), ranges)
