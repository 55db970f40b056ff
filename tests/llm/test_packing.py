"""Tests that sequence packing round-trips the exact token IDs produced by the tokenizer."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import queries, tokens
from rollbook.llm.packing import (
    DEFAULT_TOKENIZER,
    HarmonicBins,
    Piece,
    pack_sequences,
    pad_sequences,
    explode_pieces,
)
from tests.llm.corpora import (
    edge_case_documents,
    make_documents_df,
    generate_prose,
    read_documents,
)
from tests.support import assert_rows, make_df, rows

FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000.,'aZ7éí×Ж҂語🙂"]
FRAGMENTS += ["'s", "  ", "<|endoftext|>"]


def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise():
    return tokens.WordwiseTokenizer(definition())


def encode_all(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_wordwise_encoding_matches_reference_tokenizer(wordwise, encode, texts):
    assert encode_all(wordwise, texts) == [encode(text) for text in texts]


def test_encoding_is_correct_after_cache_eviction(monkeypatch, wordwise, encode):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 100)
    for text in (generate_prose(1, 50), generate_prose(2, 50), generate_prose(1, 50)):
        assert encode_all(wordwise, [text]) == [encode(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = definition("word_bpe_49k.json")
    texts = ["It's a  TEST, too.", "", generate_prose(1, 30)]
    expected = [
        Tokenizer.from_str(tokenizer_json).encode(t, add_special_tokens=False).ids
        for t in texts
    ]
    assert encode_all(tokens.WordwiseTokenizer(tokenizer_json), texts) == expected


@pytest.mark.parametrize("slack", [0, 0.02, 0.5])
def test_harmonic_bins_hold_fixed_piece_count_per_size_class(slack):
    bins = HarmonicBins(500, slack)
    lengths = np.random.default_rng(1).integers(1, 1200, 600)
    full_bins = [
        full_bin
        for n in lengths
        for full_bin in bins.add(Piece(0, 0, n, np.zeros(n, "<u4")))
    ]
    for pieces in full_bins:
        assert {500 // len(piece.ids) for piece in pieces} == {len(pieces)}
    bin_sizes = [
        sum(len(piece.ids) for piece in pieces)
        for pieces in [*full_bins, *bins.close()]
    ]
    assert sum(bin_sizes) == lengths.sum() and max(bin_sizes) <= 500
    assert min(bin_sizes[:-1]) >= 500 * (1 - slack)


@pytest.mark.parametrize("data", [edge_case_documents(), []], ids=["awkward", "empty"])
def test_packs_every_token_exactly_once(spark, encode, data):
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in explode_pieces(
            pack_sequences(make_documents_df(spark, data), capacity=300)
        ).collect()
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    tokenized_docs = [(doc_id, [*encode(text), 1]) for doc_id, text, _ in data]
    assert packed == Counter(
        (i, len(ids), *item) for i, ids in tokenized_docs for item in enumerate(ids)
    )


def expected_packing(lengths, capacity, slack):
    """Pack one batch into bins of ``(doc_id, start, length)``, repacking leftovers token by token."""
    bins, size_classes = [], defaultdict(list)
    for doc_id, total in lengths:
        start = 0
        while start < total:
            candidate_lengths = range(1, min(total - start, capacity) + 1)
            length = max(
                n
                for n in candidate_lengths
                if capacity // n * n >= capacity * (1 - slack)
            )
            size_classes[capacity // length].append((doc_id, start, length))
            start += length
            if len(size_classes[capacity // length]) == capacity // length:
                bins.append(size_classes.pop(capacity // length))
    remaining_tokens = [
        (piece, n)
        for j in sorted(size_classes)
        for piece in size_classes[j]
        for n in range(piece[2])
    ]
    for offset in range(0, len(remaining_tokens), capacity):
        runs = [
            list(run)
            for _, run in groupby(
                remaining_tokens[offset : offset + capacity], lambda x: x[0]
            )
        ]
        bins.append(
            [(run[0][0][0], run[0][0][1] + run[0][1], len(run)) for run in runs]
        )
    return bins


@pytest.mark.parametrize("partitions", [1, 5])
def test_packing_batched_by_position_matches_serial_reference(
    spark, encode, partitions
):
    data = [(n, generate_prose(n, n * 7 % 90), "s") for n in range(150)]
    docs = make_documents_df(spark, data, partitions)
    packed = pack_sequences(
        docs, capacity=100, slack=0.125, position="doc_id", lot_size=60
    )
    expected = []
    for batch_id in range(3):
        lengths = [
            (n, len(encode(text)) + 1)
            for n, text, _ in data[60 * batch_id : 60 * batch_id + 60]
        ]
        for sequence_id, pieces in enumerate(
            expected_packing(lengths, 100, 0.125), batch_id << 32
        ):
            expected += [(sequence_id, *piece) for piece in pieces]
    assert_rows(
        rows(explode_pieces(packed), "sequence_id", "doc_id", "start", "length"),
        expected,
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    data = [(n, np.arange(n, dtype="<u4").tobytes()) for n in range(1, 8)]
    padded = pad_sequences(
        make_df(spark, "length long, token_ids binary", data), 6, pad_id=70_000
    )
    actual = {
        length: np.frombuffer(ids, "<u4").tolist() for length, ids in padded.collect()
    }
    assert actual == {
        n: [*range(n)] + [70_000] * {3: 3, 5: 1}.get(n, 0) for n in range(1, 8)
    }


def test_packed_pieces_report_on_sample_data(spark, sample, encode):
    data_dir = sample / "sf0.001"
    documents = read_documents(data_dir)
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text, _ in documents
    }
    pieces = queries.packed_pieces(spark, str(data_dir)).collect()

    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) >= 0.98 * 2048 * len(sequence_lengths)
