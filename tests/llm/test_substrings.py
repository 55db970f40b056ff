"""Tests for substring deduplication against a brute-force sliding-window index."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import passages, queries, substrings
from rollbook.llm.routing import ButterflyRouter, RoutedItems, unpack_messages
from rollbook.llm.substrings import remove_repeated_substrings
from rollbook.llm.suffix_arrays import (
    longest_previous_factors,
    previous_smaller_indices,
)
from tests.llm.corpora import (
    edge_case_documents,
    make_documents_df,
    generate_prose,
    read_documents,
)
from tests.support import assert_rows


def brute_force(data, length=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in data]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = True
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        ), retained_bytes


def assert_matches_brute_force(spark, data, length=50, **options):
    result = remove_repeated_substrings(
        make_documents_df(spark, data), length, **options
    )
    summary = result.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    assert_rows(summary, brute_force(data, length))


@given(st.lists(st.integers(0, 6), max_size=40))
def test_previous_smaller_indices(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller_indices(np.array(values)).tolist() == expected


@settings(deadline=None)
@given(
    st.text("ab\0", min_size=60, max_size=130), st.integers(8, 60), st.integers(1, 9)
)
def test_longest_previous_factors(text, depth, stride):
    starts = range(len(text) - depth + 1)
    expected = [
        max(
            (
                len(os.path.commonprefix([text[i : i + depth], text[j : j + depth]]))
                for j in starts
                if j // stride < i // stride
            ),
            default=0,
        )
        for i in starts
    ]
    data = np.frombuffer(text.encode(), np.uint8)
    positions = np.array(starts)
    assert (
        longest_previous_factors(data, positions, positions // stride, depth).tolist()
        == expected
    )


def test_removes_only_full_length_matches_from_later_documents(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=50))
    data = [
        (1, f"<{passage}|{passage}>", "s"),
        (2, f"[{passage}]", "s"),
        (3, f"({passage[:49]})", "s"),
        (4, passage[:25], "s"),
        (5, passage[25:], "s"),
    ]
    result = remove_repeated_substrings(make_documents_df(spark, data))
    assert_rows(
        result.select("doc_id", "text"),
        [(i, "[]" if i == 2 else t) for i, t, _ in data],
    )


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    data = [(1, "y" * 60 + "é", "s"), (2, "y" * 60 + "è", "s")]
    row = (
        remove_repeated_substrings(make_documents_df(spark, data))
        .filter("doc_id = 2")
        .first()
    )
    assert (row.kept, row.text) == (b"\xa8", "\ufffd")


@pytest.mark.parametrize("data", [edge_case_documents(), []], ids=["awkward", "empty"])
def test_edge_cases_match_brute_force(spark, data):
    assert_matches_brute_force(spark, data)


@pytest.mark.parametrize("length", [9, 50, 130])
def test_deduplicates_frequent_passages_across_shards(spark, length):
    rng = random.Random(length)
    passage = generate_prose(0, 900)
    data = []
    for doc_id in rng.sample(range(1000), 90):
        offset = rng.randrange(len(passage))
        body = rng.choice(
            [
                passage,
                passage[offset:],
                f"{passage[:offset]}#{passage[offset:]}",
                "ab" * offset,
            ]
        )
        data.append(
            (
                doc_id,
                generate_prose(doc_id + 1, 12) + body + generate_prose(-doc_id, 5),
                "s",
            )
        )
    assert_matches_brute_force(spark, data, length, shard_bytes=8000)


def test_hot_substring_overflowing_its_shard_is_compared_with_a_representative(
    spark, monkeypatch
):
    rounds, original_judge = [], substrings._judge
    monkeypatch.setattr(
        substrings,
        "_judge",
        lambda *args: rounds.append(args[2]) or original_judge(*args),
    )
    passage = generate_prose(0, 12)
    rng = random.Random(0)
    variants = [f"{rng.getrandbits(24):x}{passage}" for _ in range(300)]
    data = [(5, "".join(variants[:150]), "s"), (2, passage[:55], "s")]
    data += [(5 + n % 40, variant, "s") for n, variant in enumerate(variants[150:])]
    assert_matches_brute_force(spark, data, shard_bytes=12_000)
    assert rounds == [24, 37, 43, 50, None]


def test_multi_hop_anchor_routing_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "FAN_OUT", 2)
    assert_matches_brute_force(
        spark,
        [
            (n, generate_prose(n % 17, 30) + generate_prose(100 + n, 30), "s")
            for n in range(60)
        ],
    )


@pytest.mark.parametrize("nodes", [7, 40, 200])
def test_messages_per_hop_scale_linearly_with_node_count(nodes):
    router = ButterflyRouter(nodes, fan_out=16)
    node_ids = np.arange(nodes)
    items_by_node = {
        node: RoutedItems(node_ids, node_ids, np.full(nodes, node))
        for node in range(nodes)
    }
    for hop in range(router.hops):
        messages = pa.concat_tables(
            router.send(node, items, hop) for node, items in items_by_node.items()
        )
        assert messages.num_rows <= 16 * nodes
        destinations = messages["node"].to_numpy()
        items_by_node = {
            node: unpack_messages(messages.filter(destinations == node))
            for node in np.unique(destinations).tolist()
        }
    assert sorted(items_by_node) == list(range(nodes))
    for node, (origins, addresses, senders) in items_by_node.items():
        assert sorted(origins) == list(range(nodes))
        assert (origins == senders).all() and (addresses == node).all()


def test_repeated_substrings_report_on_sample_data(spark, sample):
    data_dir = sample / "sf0.001"
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            n_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, n_spans, retained_bytes in brute_force(
            read_documents(data_dir)
        )
    ]
    assert_rows(queries.repeated_substrings(spark, str(data_dir)), expected)
