"""Operators that split hot keys and long dependency chains must match serial execution."""

import random
import subprocess
import sys
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from rollbook.operators import contention
from rollbook.operators import timeline as timeline_module
from rollbook.operators.components import connected_components
from rollbook.operators.kernels import decide_in_order, label_components
from rollbook.operators.statements import requests_to_statements, run_statements
from rollbook.operators.timeline import Timeline
from rollbook.plans.groups import apply_group_requests
from rollbook.plans.restore import replay_log_outcomes
from rollbook.session import TASK_ROWS_KEY, max_rows_per_task
from rollbook.sources.catalog import Catalog
from rollbook.tables import GROUPS, GROUP_REQUESTS
from tests import serial
from tests.datasets import group_request, timestamp_at_minute, read_tables
from tests.support import assert_rows, make_df, rows


def generate_skewed_rows():
    """Generate rows with two hot keys (one null), mostly tied timestamps and sparse values."""
    rng = random.Random(5)
    keys = ["hot"] * 900 + [None] * 400 + [f"k{i % 50}" for i in range(200)]
    timestamps = [timestamp_at_minute(1)] * 8 + [timestamp_at_minute(2), None]
    return [
        (key, rng.choice(timestamps), seq, seq if rng.random() < 0.02 else None)
        for seq, key in enumerate(rng.sample(keys, len(keys)))
    ]


def expected_scan_results(records):
    ordered = sorted(
        records,
        key=lambda row: (row[0] or "", row[1] or timestamp_at_minute(0), row[2]),
    )
    for _, group in groupby(ordered, key=lambda row: row[0]):
        key_rows = list(group)
        for index, row in enumerate(key_rows):
            preceding = [other[3] for other in key_rows[:index] if other[3] is not None]
            following = [
                other[3] for other in key_rows[index + 1 :] if other[3] is not None
            ]
            yield row[2], (preceding or [None])[-1], (following or [None])[0], sum(
                preceding
            )


def max_slice_size(timeline, df):
    sizes_df = timeline.with_slice(df, "slice").groupBy("key", "slice").count()
    return sizes_df.agg(F.max("count")).first()[0]


def test_slices_stay_within_row_limit_with_many_hot_keys(cramped):
    df = cramped.range(400_000).select((col("id") % 2_000).alias("key"), "id")
    assert max_slice_size(Timeline(df, "key", ["id"]), df) <= max_rows_per_task(cramped)


def test_sparse_sampling_keeps_slices_within_twice_the_row_limit(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, "1000")
    df = session.range(1_500_000).select(sqrt("id").cast("int").alias("key"), "id")
    assert max_slice_size(Timeline(df, "key", ["id"]), df) <= 2_000


@pytest.mark.parametrize("fan_out", [32, 3])
def test_timeline_splits_hot_keys_without_changing_results(
    cramped, monkeypatch, fan_out
):
    monkeypatch.setattr(timeline_module, "FAN_OUT", fan_out)
    df = make_df(
        cramped,
        "key string, at timestamp_ntz, seq bigint, value bigint",
        generate_skewed_rows(),
    )
    timeline = Timeline(df, "key", ["at", "seq"])
    assert max_slice_size(timeline, df) <= max_rows_per_task(cramped)

    value = col("value")
    scanned_df = timeline.previous(df, previous=value)
    scanned_df = timeline.total_before(
        timeline.following(scanned_df, following=value), total=value
    )
    actual = rows(scanned_df, "seq", "previous", "following", "total")
    assert_rows(actual, expected_scan_results(generate_skewed_rows()))


def labels_to_clusters(labels):
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, set()).add(node)
    return {frozenset(nodes) for nodes in nodes_by_component.values()}


def expected_clusters(edges):
    clusters = set()
    for edge in edges:
        overlapping = {cluster for cluster in clusters if cluster & set(edge)}
        clusters = clusters - overlapping | {frozenset(edge).union(*overlapping)}
    return clusters


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1))
def test_label_components_on_small_graph(edges):
    batch = pa.record_batch(dict(zip("ab", zip(*edges, strict=True), strict=True)))
    (labels,) = label_components(iter([batch]))
    pairs = zip(*labels.to_pydict().values(), strict=True)
    assert labels_to_clusters(pairs) == expected_clusters(edges)


def test_connected_components_of_chain_star_and_cycle_exceeding_task_limit(cramped):
    chain = [(node, node + 1) for node in range(150)]
    star = [(2**62, 1_000 + leaf) for leaf in range(150)]
    cycle = [(-1 - node, -1 - (node + 1) % 30) for node in range(30)]
    edges = chain + star + cycle + [(5_000, 5_001)] * 3
    edges_df = make_df(
        cramped, "x bigint, y bigint", edges + [(7_000, 7_000), (None, 1)]
    )
    assert labels_to_clusters(
        connected_components(edges_df).collect()
    ) == expected_clusters(edges)


def renumbering_chain(start):
    return [
        ("UPDATE", start + step, f"n{step}", start + step + 1) for step in range(130)
    ]


CONFLICT_CASES = {
    "a long chain of id changes": renumbering_chain(1),
    "a chain whose first link is missing": renumbering_chain(2),
    "a hot name that changes hands": [
        ("DELETE", 10) if step == 70 else ("INSERT", 10 + step, "HOT")
        for step in range(150)
    ],
    "renames of a group that is deleted early": [
        ("DELETE", 1) if step == 5 else ("UPDATE", 1, f"n{step % 3}")
        for step in range(150)
    ],
}


@pytest.mark.parametrize("contest", CONFLICT_CASES)
def test_cluster_exceeding_task_limit_matches_serial_execution(
    cramped, make_source, contest
):
    requests = [
        group_request(seq, *request)
        for seq, request in enumerate(CONFLICT_CASES[contest])
    ]
    source = make_source(study_groups=[(1, "first", 7)], group_requests=requests)
    catalog = Catalog(cramped, source)
    statements_df, _ = requests_to_statements(
        catalog.read(GROUP_REQUESTS), GROUPS, "request_no"
    )
    outcomes_df = run_statements(catalog.read(GROUPS), statements_df, GROUPS)

    input_tables = read_tables(source)
    registry = serial.Registry(input_tables)
    expected = []
    for request in input_tables["group_requests"]:
        _, new_key, status = registry.group_request(request)
        counter = (
            registry.groups.get(new_key, (None, None))[1]
            if status == "applied"
            else None
        )
        expected.append((request["request_no"], status, counter))
    counter = when(col("status") == "applied", col("after.c_val"))
    assert_rows(rows(outcomes_df, "seq", "status", counter), expected)


@pytest.fixture
def passes(monkeypatch):
    """Record the ``(cluster, slice, seq)`` of the statements sent to Python in each pass."""
    recorded_passes = []
    original_decide = contention._decide

    def decide_spy(statements_df, balances_df):
        if sent_rows := rows(statements_df, "cluster", "slice", "seq"):
            recorded_passes.append(sent_rows)
        return original_decide(statements_df, balances_df)

    monkeypatch.setattr(contention, "_decide", decide_spy)
    return recorded_passes


def test_only_conflicting_statements_reach_python_grouped_by_cluster(
    spark, make_source, passes
):
    conflicting = [
        ("INSERT", 10, "a"),
        ("INSERT", 11, "A"),
        ("DELETE", 1),
        ("INSERT", 12, "oak"),
    ]
    independent = [
        ("INSERT", 2, "b"),
        ("INSERT", 13, "ELM"),
        ("UPDATE", 3, "ASH", 14),
        ("DELETE", 9),
    ]
    source = make_source(
        study_groups=[(1, "Oak", 0), (2, "Elm", 0), (3, "Ash", 5)],
        group_requests=[
            group_request(n, *request)
            for n, request in enumerate(conflicting + independent)
        ],
    )
    expected = serial.apply_group_requests(read_tables(source))
    assert_rows(apply_group_requests(spark, source), expected)
    (sent_rows,) = passes
    clusters = labels_to_clusters((seq, cluster) for cluster, _, seq in sent_rows)
    assert clusters == {frozenset([0, 1]), frozenset([2, 3])}


@pytest.mark.parametrize("slices", [4, 32])
def test_dangling_chain_takes_two_passes_regardless_of_length(
    spark, make_source, passes, slices
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, "200")
    log = [
        (n, "UPDATE", n + 1, n, "Ana", 1, timestamp_at_minute(n))
        for n in range(200 * slices)
    ]
    source = make_source(students_log=log, study_groups=[(1, "Oak", 0)])
    assert_rows(
        replay_log_outcomes(session, source), [(entry[0], "no_match") for entry in log]
    )
    slices_per_pass = [
        {slice_id for _, slice_id, _ in sent_rows} for sent_rows in passes
    ]
    assert slices_per_pass == [set(range(1, slices + 1)), set(range(2, slices + 1))]


def test_executors_can_unpickle_kernels_without_the_package(tmp_path):
    script = "import pickle, sys; sys.modules['rollbook'] = None; pickle.load(sys.stdin.buffer)"
    pickled_kernels = cloudpickle.dumps([decide_in_order, label_components])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernels, cwd=tmp_path, check=True
    )


GROUP_IDS = st.integers(1, 4)
GROUP_NAMES = st.sampled_from("abc")


@settings(deadline=None, database=None)
@given(
    st.dictionaries(GROUP_IDS, GROUP_NAMES),
    st.lists(
        st.tuples(
            st.sampled_from(serial.WRITE_ACTIONS), GROUP_IDS, GROUP_NAMES, GROUP_IDS
        )
    ),
)
def test_decide_in_order_matches_serial_execution_across_batches_and_slices(
    existing, requests
):
    groups = [{"id": key, "name": name, "c_val": 0} for key, name in existing.items()]
    registry = serial.Registry(
        {"students": [], "study_groups": groups, "id_sequences": []}
    )
    slice_rows = [
        {"new_id": key, "label": name, "holders": 1} for key, name in existing.items()
    ]
    slice_rows += [
        {"label": name, "holders": n} for name, n in Counter(existing.values()).items()
    ]
    expected = []
    for seq, (action, key, name, new_key) in enumerate(requests):
        request = group_request(seq, action, key, name, new_key)
        request = dict(zip(GROUP_REQUESTS.columns, request, strict=True))
        _, new_key, status = registry.group_request(request)
        expected.append(status)
        old_fields = {} if action == "INSERT" else {"old_id": key}
        new_fields = {} if action == "DELETE" else {"new_id": new_key, "label": name}
        slice_rows.append({"seq": seq, **old_fields, **new_fields})

    int_columns = (
        "cluster",
        "slice",
        "seq",
        "old_id",
        "new_id",
        "holders",
        "expires",
        "cargo",
    )
    schema = pa.schema(
        dict.fromkeys(int_columns, "int64") | {"label": "string", "verdict": "string"}
    )
    two_slices = pa.Table.from_pylist(
        [row | {"slice": n} for n in (1, 2) for row in slice_rows], schema
    )
    result = pa.Table.from_batches(
        decide_in_order(iter(two_slices.to_batches(3))), schema
    )
    assert result["verdict"].to_pylist() == expected * 2
