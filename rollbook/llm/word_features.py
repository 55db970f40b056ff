"""Word-level features for the quality classifier: a hash and bit flags for each word in a batch."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import lengths_to_offsets, ranges, rebatch_by_text_size

# A word has the flags of all its characters. The last three depend on its length and context.
LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL, SHORT, STUTTER, ECHO = (
    1 << bit for bit in range(9)
)
# These two flags are set from the corpus vocabulary.
RARE, STRANGE = 2 * ECHO, 4 * ECHO

_SHAPE_MASK = LOWER | UPPER | DIGIT | STOP | PAUSE | SYMBOL | SHORT
_CONTEXT_MASK = STUTTER | ECHO | STRANGE

# Sentence-ending punctuation, and the ASCII punctuation used within a sentence.
_SENTENCE_TERMINATORS = ".!?…。！？؟।"
_INNER_PUNCTUATION = ",;:'\"()-"

_SHORT_WORD_LENGTH = 3
_BATCH_TEXT_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each statistic is the fraction of words with any flag in the first mask and none in the second.
STATISTICS = {
    "plain": (LOWER, DIGIT | SYMBOL),
    "fresh_plain": (LOWER, DIGIT | SYMBOL | ECHO),
    "short_plain": (SHORT, UPPER | DIGIT | SYMBOL | STUTTER),
    "symbolic": (SYMBOL, 0),
    "shouted": (UPPER, LOWER),
    "letterless": (DIGIT | STOP | PAUSE | SYMBOL, LOWER | UPPER),
    "sentence_ends": (STOP, 0),
    "stuttered": (STUTTER, 0),
    "echoed": (ECHO, 0),
    "common": (_SHAPE_MASK, RARE),
}


class WordBatch(NamedTuple):
    """The ``row`` index, hash and flags of each word in a batch, and the word count of each row."""

    row: np.ndarray
    hashes: np.ndarray
    traits: np.ndarray
    counts: np.ndarray


def build_character_flags() -> np.ndarray:
    """Build a flag lookup table for the Basic Multilingual Plane, with 0 for whitespace."""

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if character.isspace():
            return 0
        if category[0] in "LM":
            return UPPER if category in ("Lu", "Lt") else LOWER
        if character in _SENTENCE_TERMINATORS:
            return STOP
        if (
            character in _INNER_PUNCTUATION
            or category[0] == "P"
            and not character.isascii()
        ):
            return PAUSE
        return DIGIT if category[0] == "N" else SYMBOL

    return np.array(
        [classify(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


def split_words(texts: pa.Array, flag_table: np.ndarray) -> WordBatch:
    """Tokenize whole texts on whitespace, treating null as empty.

    A word is flagged ``STUTTER`` if it equals the previous word, and ``ECHO`` if it ends a trigram
    that occurred earlier in the same text.
    """
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    char_flags = flag_table.take(code_points, mode="clip")
    starts, ends = (np.flatnonzero(np.diff(char_flags > 0)) + 1).reshape(-1, 2).T
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in strings]))
    counts = np.diff(np.searchsorted(starts, offsets + 1))
    row = np.repeat(np.arange(len(strings)), counts)

    # A word's hash is the sum of its character bigram hashes.
    code_points = code_points * (char_flags > 0)
    bigrams = (code_points[1:] + code_points[:-1] * np.uint32(0x01000193)) * np.uint32(
        0x9E3779B1
    )
    bigrams ^= bigrams >> 15
    hashes = (
        np.add.reduceat(bigrams, starts - 1, dtype=np.uint32).astype(np.uint64)
        * _HASH_MULTIPLIER
    )

    word_keys = hashes ^ row.astype(np.uint64)
    trigrams = (
        np.roll(word_keys, 2) * _HASH_MULTIPLIER + np.roll(word_keys, 1)
    ) * _HASH_MULTIPLIER + word_keys
    position = np.arange(len(row)) - np.repeat(lengths_to_offsets(counts)[:-1], counts)
    repeats_trigram = _duplicate_mask(np.where(position >= 2, trigrams, 0)) & (
        position >= 2
    )
    flags = np.bitwise_or.reduceat(char_flags, starts).astype(np.int64)
    flags |= SHORT * (ends - starts <= _SHORT_WORD_LENGTH) | ECHO * repeats_trigram
    flags |= STUTTER * ((word_keys == np.roll(word_keys, 1)) & (position >= 1))
    return WordBatch(row, hashes, flags, counts)


def iter_word_batches(
    batches: Iterable[pa.RecordBatch], flag_table: np.ndarray
) -> Iterator[WordBatch]:
    """Tokenize the ``text`` column in small batches to limit memory use."""
    for batch in rebatch_by_text_size(batches, _BATCH_TEXT_BYTES):
        yield split_words(batch["text"], flag_table)


def with_garbled_copies(words: WordBatch, one_in: int) -> WordBatch:
    """Append copies of sampled texts, with the same word shapes but randomized word hashes.

    About one in ``one_in`` texts is copied. Both sampling and randomization are seeded by its words.
    """
    text_hashes = np.zeros(len(words.counts), np.uint64)
    np.add.at(text_hashes, words.row, words.hashes)
    is_sampled = (text_hashes >> 32) % one_in == 0
    counts = words.counts[is_sampled]
    word_mask = is_sampled[words.row]
    seeds = (
        text_hashes[words.row[word_mask]] + ranges(0, counts).astype(np.uint64)
    ) * _HASH_MULTIPLIER
    row = len(words.counts) + np.repeat(np.arange(len(counts)), counts)
    copies = WordBatch(
        row,
        (seeds ^ seeds >> 32) * _HASH_MULTIPLIER,
        words.traits[word_mask] & _SHAPE_MASK,
        counts,
    )
    return WordBatch(*map(np.concatenate, zip(words, copies, strict=True)))


def statistics(words: WordBatch) -> dict[str, np.ndarray]:
    """Return ``n_words`` and the fractions defined in ``STATISTICS`` for each text."""
    offsets = lengths_to_offsets(words.counts)
    total = np.maximum(words.counts, 1)

    def match_ratio(include_mask: int, exclude_mask: int) -> np.ndarray:
        matches = np.flatnonzero(
            (words.traits & include_mask > 0) & (words.traits & exclude_mask == 0)
        )
        return np.diff(np.searchsorted(matches, offsets)) / total

    return {"n_words": words.counts} | {
        name: match_ratio(*masks) for name, masks in STATISTICS.items()
    }


def hashed_features(words: WordBatch, bits: int) -> list[np.ndarray]:
    """Hash each word's spelling, shape and context to three feature indexes below ``2 ** bits``."""
    flag_hashes = [
        ((words.traits & mask) + 1).astype(np.uint64) * _HASH_MULTIPLIER
        for mask in (_SHAPE_MASK, _CONTEXT_MASK)
    ]
    return [
        (hashes >> np.uint64(64 - bits)).astype(np.int64)
        for hashes in (words.hashes, *flag_hashes)
    ]


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    group_starts = np.flatnonzero(np.diff(values[order], prepend=~values[order[:1]]))
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.minimum.reduceat(order, group_starts)] = False
    return is_duplicate
