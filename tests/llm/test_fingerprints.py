"""Tests for Order MinHash: agreement with a reference, and sensitivity to edits and order."""

import random
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from rollbook.llm.fingerprints import (
    WORD_PATTERN,
    fingerprint_to_hex,
    fingerprint_similarity,
    order_minhash,
)
from tests.llm.corpora import edge_case_documents, make_documents_df, generate_prose
from tests.support import make_df


def hash_upper_32_bits(*parts):
    """Return the upper 32 bits of Spark's ``xxhash64`` for a list of values."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state >> 32


def expected_sampled_tuples(text, k, tuple_size, n_slots):
    words = re.findall(WORD_PATTERN, text or "")
    occurrences = Counter()
    items = []
    for position in range(len(words)):
        kmer = [
            word.encode() for word in words[max(position - k + 1, 0) : position + 1]
        ]
        kmer_hash = hash_upper_32_bits(struct.pack("<i", 42), *reversed(kmer))
        occurrence_hash = hash_upper_32_bits(
            struct.pack("<Q", kmer_hash << 32),
            struct.pack("<i", occurrences[kmer_hash]),
        )
        items.append(
            (position, occurrence_hash if occurrences[kmer_hash] else kmer_hash)
        )
        occurrences[kmer_hash] += 1
    for slot in range(n_slots):
        origin = (slot << 32) // n_slots + (1 << 31)
        ranked = sorted(items, key=lambda item: (item[1] - origin) % (1 << 32))
        yield [
            kmer_hash
            for _, kmer_hash in sorted((ranked[:tuple_size] * tuple_size)[:tuple_size])
        ]


@pytest.mark.parametrize("data", [edge_case_documents(), []], ids=["awkward", "empty"])
def test_each_slot_hashes_its_minimal_kmers_in_text_order(spark, data):
    docs = make_documents_df(spark, data)
    result = order_minhash(docs, k=2, picks=3, slots=8)
    assert result.columns == [*docs.columns, "fingerprint"]

    sampled_tuples = [
        (doc_id, list(expected_sampled_tuples(text, 2, 3, 8)))
        for doc_id, text, _ in data
    ]
    reference_df = make_df(
        spark, "doc_id long, tuples array<array<long>>", sampled_tuples
    )
    expected = reference_df.select(
        "doc_id", fingerprint_to_hex(transform("tuples", lambda hashes: F.hash(hashes)))
    )
    actual = result.select("doc_id", fingerprint_to_hex("fingerprint"))
    assert Counter(actual.collect()) == Counter(expected.collect())


def compute_similarities(spark, pairs, **options):
    pairs_df = make_df(spark, "one string, other string", pairs)
    for column in pairs_df.columns:
        pairs_df = order_minhash(pairs_df, column, column, **options)
    return [
        row[0]
        for row in pairs_df.select(fingerprint_similarity("one", "other")).collect()
    ]


def test_similarity_decreases_with_edit_distance(spark):
    words = generate_prose(1, 3000).split()
    rng = random.Random(1)
    edited = [
        " ".join("edit" if rng.random() < edit_rate else word for word in words)
        for edit_rate in (0, 0.01, 0.05, 0.2, 1)
    ]
    scores = compute_similarities(
        spark, [(" ".join(words), text) for text in edited], slots=256
    )
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_reordering_and_repetition_reduce_similarity_for_matching_kmer_sets(spark):
    first = generate_prose(1, 2000)
    second = generate_prose(2, 2000)
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, f"{first} {first}")]
    swapped, doubled = compute_similarities(spark, pairs, slots=256)
    assert swapped == pytest.approx(0.5, abs=0.1) and doubled == pytest.approx(
        0.25, abs=0.1
    )


def test_texts_without_words_match_only_each_other(spark):
    assert compute_similarities(spark, [(None, ""), ("", " \n"), ("", "word")]) == [
        1,
        1,
        0,
    ]
