"""Track the common words of a corpus in a fixed-size bitmap indexed by word hash."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from rollbook.llm.arrays import lengths_to_offsets, ranges
from rollbook.llm.corpus import limit_arrow_batches
from rollbook.llm.word_features import (
    ECHO,
    RARE,
    STRANGE,
    STUTTER,
    WordBatch,
    build_character_flags,
    iter_word_batches,
)

SLOT_BITS = 20

# Names and technical terms appear among common words, so a sliding window is flagged ``STRANGE``
# only if nearly all of its words are rare.
_STRETCH, _RARE_IN_STRANGE_STRETCH = 10, 8


class Vocabulary(NamedTuple):
    """A bitmap of the ``common`` hash slots, and the fraction of corpus words that they cover."""

    common: bytes
    coverage: float

    def mark(self, words: WordBatch) -> WordBatch:
        """Flag uncommon words as ``RARE``, and words that end a mostly rare window as ``STRANGE``.

        Words already flagged as repeats (``STUTTER`` or ``ECHO``) are not also flagged ``STRANGE``.
        """
        slots = _hash_to_slots(words)
        is_rare = (
            np.frombuffer(self.common, np.uint8)[slots >> 3] >> (slots & 7) & 1 == 0
        )
        window_starts = np.arange(len(is_rare)) - np.minimum(
            ranges(0, words.counts), _STRETCH - 1
        )
        prefix_sums = lengths_to_offsets(is_rare)
        not_repeated = words.traits & (STUTTER | ECHO) == 0
        is_strange = not_repeated & (
            prefix_sums[1:] - prefix_sums[window_starts] >= _RARE_IN_STRANGE_STRETCH
        )
        return words._replace(
            traits=words.traits | RARE * is_rare | STRANGE * is_strange
        )


def count_vocabulary(docs: DataFrame) -> Vocabulary:
    """Count all words into ``2 ** SLOT_BITS`` hash slots, pre-aggregating within each partition.

    A slot is common if its count exceeds both one and twice the mean, so the bitmap does not
    saturate as the corpus grows. At most one row per slot is collected. Null texts have no words,
    duplicate rows are counted each time, and a corpus without words has no common slots.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for words in iter_word_batches(batches, build_character_flags()):
            np.add.at(counts, _hash_to_slots(words), 1)
        used_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": used_slots, "n": counts[used_slots]})

    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "slot long, n long")
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    is_common = counts > max(1, 2 * counts.mean())
    coverage = float(counts[is_common].sum() / max(counts.sum(), 1))
    return Vocabulary(np.packbits(is_common, bitorder="little").tobytes(), coverage)


def _hash_to_slots(words: WordBatch) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
