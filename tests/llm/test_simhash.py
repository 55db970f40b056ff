"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from rollbook.llm import queries
from rollbook.llm.bit_slices import find_pairs_within_radius
from rollbook.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
    assign_tiles,
)
from rollbook.operators.components import connected_components
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    edge_case_documents,
    make_documents_df,
    generate_prose,
    read_documents,
)
from tests.support import assert_rows, make_df, rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def partition(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def cluster_within_radius(fingerprints, radius):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= radius
    )
    return partition(fingerprints, edges)


def brute_force(data):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, _ in data]
    groups = cluster_within_radius({value for _, value in fingerprints}, 3)
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def generate_clustered_fingerprints(seed, count, n_random_centers, max_flips):
    rng = random.Random(seed)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_random_centers))]
    flipped_bits = [
        rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(count)
    ]
    return [
        rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in flipped_bits
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
@pytest.mark.parametrize("count", [0, 1, 64, 65, 200])
def test_bit_sliced_hamming_search_matches_brute_force(radius, count):
    fingerprints = generate_clustered_fingerprints(radius, count, 3, radius + 1)
    ends = np.minimum((np.arange(count) // 90 + 1) * 90, count)
    actual = zip(
        *find_pairs_within_radius(np.array(fingerprints, np.uint64), ends, radius),
        strict=True,
    )
    pairs = [(i, j) for i in range(count) for j in range(i + 1, ends[i])]
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert sorted(actual) == expected


def make_signed_fingerprints_df(spark, fingerprints):
    return make_df(
        spark,
        "fingerprint long",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )


@pytest.mark.parametrize("tile_rows", [12, 2048])
def test_tiling_large_buckets_preserves_connectivity(spark, tile_rows):
    fingerprints = generate_clustered_fingerprints(1, 700, 2, 5)
    edges = link_fingerprints(
        make_signed_fingerprints_df(spark, fingerprints), 3, tile_rows
    ).collect()
    actual = partition(fingerprints, [(a % 2**64, b % 2**64) for a, b in edges])
    assert actual == cluster_within_radius(set(fingerprints), 3)


def test_distributed_contraction_matches_brute_force_on_skewed_bucket(cramped):
    rng = random.Random(4)
    fingerprints = {rng.getrandbits(22) for _ in range(900)} | {
        2**64 - 1 - offset for offset in range(8)
    }
    labels = connected_components(
        link_fingerprints(make_signed_fingerprints_df(cramped, fingerprints), 3, 7)
    ).collect()
    assert len(labels) > 200
    actual = partition(
        fingerprints, [(node % 2**64, component % 2**64) for node, component in labels]
    )
    assert actual == cluster_within_radius(fingerprints, 3)


def test_tiled_row_count_scales_roughly_linearly_with_bucket_size(spark):
    # Two of the five bit blocks are constant, so all of these fingerprints share one bucket.
    rng = random.Random(5)
    bits = [1 << position for position in range(40) if position % 5 > 1]
    totals = []
    for count in (10_000, 50_000):
        fingerprints = {
            sum(bit for bit in bits if rng.random() < 0.5) for _ in range(count)
        }
        sizes = rows(
            assign_tiles(make_signed_fingerprints_df(spark, fingerprints))
            .groupBy("tile")
            .count(),
            "count",
        )
        assert max(sizes) <= (2048,)
        totals.append(sum(size * n_tiles for (size,), n_tiles in sizes.items()))
    assert totals[1] <= 6 * totals[0]


@pytest.mark.parametrize("data", [edge_case_documents(), []], ids=["awkward", "empty"])
def test_edge_cases_match_brute_force(spark, data):
    result = find_near_duplicates(make_documents_df(spark, data))
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0'))"
    assert_rows(
        result.selectExpr("doc_id", hex_expr, "component_id"), brute_force(data)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(1, 3000)
    unique_rows = [
        (3, text, "a"),
        (4, generate_prose(2, 50), "a"),
        (None, generate_prose(3, 50), "a"),
        (7, None, "a"),
    ]
    duplicate_rows = [
        (None, text, "b"),
        (5, text + " more", "b"),
        (8, "", "b"),
        *unique_rows,
    ]
    result = drop_near_duplicates(
        make_documents_df(spark, unique_rows + duplicate_rows)
    )
    assert_rows(result, [(*row, *COLLIDING_COLUMNS) for row in unique_rows])


def test_near_duplicate_groups_report_on_sample_data(spark, sample):
    data_dir = sample / "sf0.01"
    expected = brute_force(read_documents(data_dir))
    assert_rows(queries.near_duplicate_groups(spark, str(data_dir)), expected)
