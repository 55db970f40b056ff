"""Test that insert chains with alternating id and name conflicts resolve exactly, in few passes."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from rollbook.operators import contention, ranking
from rollbook.operators.grouping import left_join_nullable_key
from rollbook.operators.kernels import leave_block
from rollbook.plans.groups import apply_group_requests, load_groups
from rollbook.session import TASK_ROWS_KEY
from tests import serial
from tests.datasets import group_request, read_tables
from tests.support import assert_rows, make_df, rows, session_with, work_done

SLICE_SIZE = 200


def expected_roots_and_depths(parents):
    """Return ``(node, root, depth)`` rows for a forest whose parents sort before their children."""
    resolved = {}
    for node, parent in sorted(parents.items()):
        root, depth = resolved.get(parent, (parent, 0))
        resolved[node] = root, depth + 1
    return [(node, *root_and_depth) for node, root_and_depth in resolved.items()]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(-20, 20), st.integers(1, 3), min_size=1))
def test_resolves_nodes_to_first_ancestor_outside_block(steps):
    parents = {node: node - step for node, step in steps.items()}
    result = leave_block(
        pa.table({"node": list(parents), "parent": list(parents.values())})
    )
    assert sorted(
        zip(*result.to_pydict().values(), strict=True)
    ) == expected_roots_and_depths(parents)


def test_ranks_forest_with_randomly_assigned_blocks(spark):
    rng = random.Random(3)
    parents = {
        node: node - rng.randint(1, 4) for node in range(600) if rng.random() < 0.99
    }
    edges = [(rng.randrange(9), node, parent) for node, parent in parents.items()]
    ranked_df = ranking.rank_lists(
        make_df(spark, "block int, node bigint, parent bigint", edges)
    )
    assert_rows(ranked_df, expected_roots_and_depths(parents))


def make_alternating_inserts(length, start=0, stem="n"):
    """Build inserts ``(1, n0) (1, n1) (2, n1) (2, n2) ...`` with names in alternating case."""
    stems = [stem, stem.upper()]
    return [
        ("INSERT", start + n // 2 + 1, f"{stems[n % 2]}{(n + 1) // 2}")
        for n in range(length)
    ]


def make_numbered_requests(requests):
    return [
        group_request(request_no, *request)
        for request_no, request in enumerate(requests)
    ]


@pytest.fixture
def passes(monkeypatch):
    """Count conflict resolution passes (``_decide``) and pointer jumping rounds (``_jump``)."""
    calls = Counter()

    def count_calls(module, name):
        original = getattr(module, name)
        monkeypatch.setattr(
            module, name, lambda *args: calls.update([name]) or original(*args)
        )

    count_calls(contention, "_decide")
    count_calls(ranking, "_jump")
    return calls


@pytest.mark.parametrize(("slices", "stored"), [(4, []), (32, [(-1, "N0", 0)])])
def test_conflict_chain_resolves_in_logarithmic_passes(
    spark, make_source, passes, slices, stored
):
    source = make_source(
        study_groups=stored,
        group_requests=make_numbered_requests(
            make_alternating_inserts(slices * SLICE_SIZE)
        ),
    )
    outcomes_df = load_groups(
        session_with(spark, {TASK_ROWS_KEY: SLICE_SIZE - 1}), source
    )
    assert_rows(outcomes_df, serial.load_groups(read_tables(source)))
    # One call handles clusters that fit in a single task, although this input has none.
    assert passes["_decide"] == 1 + 2
    assert passes["_jump"] <= slices.bit_length() + 1


def test_detects_chain_despite_retries_with_new_request_numbers(
    spark, make_source, passes
):
    retried_requests = [
        request
        for request in make_alternating_inserts(4 * SLICE_SIZE)
        for _ in range(3)
    ]
    source = make_source(group_requests=make_numbered_requests(retried_requests))
    outcomes_df = load_groups(
        session_with(spark, {TASK_ROWS_KEY: SLICE_SIZE - 1}), source
    )
    assert_rows(outcomes_df, serial.load_groups(read_tables(source)))
    assert passes["_decide"] == 1 + 2


def test_branching_and_merging_chains_with_interleaved_statements(
    spark, make_source, passes
):
    first_chain = make_alternating_inserts(1_500)
    second_chain = make_alternating_inserts(1_500, start=10_000, stem="m")
    requests = [
        request
        for pair in zip(first_chain, second_chain, strict=True)
        for request in pair
    ]
    # These reuse ids from the first chain and would mask its edges if not guaranteed to fail.
    requests[:0] = [("INSERT", key, "taken") for key in range(1, 750, 5)]
    requests.insert(1_000, ("DELETE", 10_212))
    requests.insert(2_000, ("UPDATE", 400, "m470"))
    requests += [
        ("INSERT", 751, "m750"),
        ("INSERT", 751, "fork"),
        ("INSERT", 752, "n750"),
    ]
    requests += [("DELETE", key) for key in range(1, 750, 3)]
    source = make_source(
        study_groups=[(-1, "Taken", 3)], group_requests=make_numbered_requests(requests)
    )
    groups_df = apply_group_requests(
        session_with(spark, {TASK_ROWS_KEY: SLICE_SIZE - 1}), source
    )
    assert_rows(groups_df, serial.apply_group_requests(read_tables(source)))
    assert passes["_decide"] <= 1 + 4


def test_load_groups_job_count_is_bounded(spark, sample):
    with work_done(spark) as metrics:
        load_groups(spark, str(sample / "sf0.01")).collect()
    assert metrics["jobs"] <= 24


def test_null_join_keys_do_not_cause_partition_skew(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    session = session_with(spark, overrides)
    join_key = when(col("id") < 2, col("id")).alias("key")
    right_df = session.range(8_000).select(
        col("id").alias("key"), lit("hit").alias("match")
    )
    joined_df = left_join_nullable_key(
        session.range(8_000).select("id", join_key), right_df, "key", spread="id"
    )
    assert rows(joined_df, "key", "match") == {
        (0, "hit"): 1,
        (1, "hit"): 1,
        (None, None): 7_998,
    }
    assert max(rows(joined_df, spark_partition_id()).values()) < 2_000
