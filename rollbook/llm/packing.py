"""Pack documents into training sequences by harmonic bin packing.

See Lee and Lee, "A simple on-line bin-packing algorithm", 1985. A piece whose length is in
``(capacity / (j + 1), capacity / j]`` belongs to class ``j``, and a bin of that class holds exactly
``j`` pieces. Tasks pack independently, so a shuffle is only needed when an ordering is specified.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    rpad,
    spark_partition_id,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import rebatch_by_text_size
from rollbook.llm.corpus import limit_arrow_batches, get_shuffle_partitions
from rollbook.llm.tokens import WordwiseTokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ID_BYTES = 4
_BATCH_TEXT_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 20
# Number of low bits in a sequence id that hold the sequence's index within its lot.
_NUMBER_BITS = 32
_SEQUENCE_SCHEMA = (
    "sequence_id long, length long, token_ids binary,"
    " pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split after ``length`` tokens, copying the head so it does not pin its batch in memory."""
        doc_id, start, doc_tokens, ids = self
        return (
            Piece(doc_id, start, doc_tokens, ids[:length].copy()),
            Piece(doc_id, start + length, doc_tokens, ids[length:]),
        )


class HarmonicBins:
    """The open bins of one task, at most one per size class.

    Standard harmonic packing leaves up to half of a bin empty. This variant first splits documents
    into pieces sized so that a completed bin wastes at most the fraction ``slack`` of its capacity.
    """

    def __init__(self, capacity: int, slack: float) -> None:
        lengths = np.arange(1, capacity + 1)
        within_slack = capacity % lengths <= slack * capacity
        self._capacity = capacity
        self._longest_snug = [
            0,
            *np.maximum.accumulate(lengths * within_slack).tolist(),
        ]
        self._open: defaultdict[int, list[Piece]] = defaultdict(list)

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack all documents and yield the bins in order of completion."""
        for document in documents:
            yield from self.add(document)
        yield from self.close()

    def add(self, remaining: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any bins that it completes."""
        while len(remaining.ids):
            length = self._longest_snug[min(len(remaining.ids), self._capacity)]
            piece, remaining = remaining.cut(length)
            pieces_per_bin = self._capacity // length
            self._open[pieces_per_bin].append(piece)
            if len(self._open[pieces_per_bin]) == pieces_per_bin:
                yield self._open.pop(pieces_per_bin)

    def close(self) -> Iterator[list[Piece]]:
        """Flush the open bins, merging them so that only the last can be partially filled."""
        current_bin, free_space = [], self._capacity
        for pieces_per_bin in sorted(self._open):
            for remaining in self._open.pop(pieces_per_bin):
                while len(remaining.ids):
                    piece, remaining = remaining.cut(free_space)
                    current_bin.append(piece)
                    free_space -= len(piece.ids)
                    if not free_space:
                        yield current_bin
                        current_bin, free_space = [], self._capacity
        if current_bin:
            yield current_bin


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    slack: float = 0.02,
    position: str | None = None,
    lot_size: int = 1 << 18,
) -> DataFrame:
    """Tokenize each text without truncation, append ``eos_id``, and pack the tokens into sequences.

    ``tokenizer_file`` is a ``tokenizers`` definition on the driver, and defaults to
    ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. No sequence exceeds ``capacity``, and all but one
    per lot leave at most the fraction ``slack`` unused. Less padding means more splits: the default
    splits most documents that would fit whole, while 0.5 splits only those that are too long or
    left over at the end of a lot.

    A *lot* is a group of rows that is packed independently. By default it is an input partition. If
    ``position`` names a column of unique positions, it is a range of ``lot_size`` positions. In that
    case the sequence ids follow position order, and the result does not depend on partitioning.

    Returns a unique ``sequence_id``, ``length``, the ``token_ids`` as little-endian unsigned 32-bit
    integers without padding, and ``pieces``. Each piece has its ``doc_id``, its ``start`` and
    ``length`` in the document, the document's ``doc_tokens``, and its ``offset`` in the sequence.
    A null or empty text encodes to just ``eos_id``, and invalid UTF-8 is replaced with U+FFFD.
    Duplicate rows are each packed, and null ids are preserved. Other columns are ignored, and empty
    input produces no sequences.
    """
    if capacity < 1 or lot_size < 1 or slack < 0:
        raise ValueError(
            "capacity and lot_size must be positive, and slack must not be negative."
        )
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers reuse a broadcast across tasks, which also preserves the cache of encoded words.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        tokenizer = _get_cached_tokenizer(tokenizer_broadcast.value)
        for batch in rebatch_by_text_size(batches, _BATCH_TEXT_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            ids_with_eos = np.insert(ids.astype("<u4"), offsets[1:], eos_id)
            ids_per_doc = np.split(
                ids_with_eos, offsets[1:-1] + np.arange(1, batch.num_rows)
            )
            lots = batch["lot"].to_pylist()
            doc_ids = batch["doc_id"].to_pylist()
            for lot, doc_id, token_ids in zip(lots, doc_ids, ids_per_doc, strict=True):
                yield lot, Piece(doc_id, 0, len(token_ids), token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = HarmonicBins(capacity, slack)
        for lot, lot_docs in groupby(tokenize_batches(batches), itemgetter(0)):
            numbered_bins = enumerate(
                bins.pack(map(itemgetter(1), lot_docs)), lot << _NUMBER_BITS
            )
            while batch_bins := list(
                islice(numbered_bins, _IDS_PER_BATCH // capacity + 1)
            ):
                yield _to_record_batch(batch_bins, arrow_schema)
        pa.default_memory_pool().release_unused()

    limit_arrow_batches(docs.sparkSession)
    columns = col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    if position is None:
        return docs.select(*columns, spark_partition_id().alias("lot")).mapInArrow(
            pack_partition, schema
        )
    with_position = docs.select(
        *columns, zeroifnull(position).cast("long").alias("position")
    )
    with_lot = with_position.withColumn("lot", expr(f"position div {lot_size:d}"))
    ordered = with_lot.repartition(
        get_shuffle_partitions(docs), "lot"
    ).sortWithinPartitions("position")
    return ordered.mapInArrow(pack_partition, schema)


def pad_sequences(
    sequences: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Right-pad the ``token_ids`` of packed sequences to ``capacity`` with ``pad_id``.

    A sequence whose length is a power of two can be batched as is, so it is not padded.
    ``length`` still excludes padding, and sequences are never truncated.
    """
    length = col("length")
    padded_length = when(bit_count(length) == 1, length).otherwise(
        greatest(length, lit(capacity))
    )
    pad_bytes = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded_ids = rpad("token_ids", (padded_length * _ID_BYTES).cast("int"), pad_bytes)
    return sequences.withColumn("token_ids", padded_ids)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and ``token_ids``."""
    start_byte = (col("offset") * _ID_BYTES + 1).cast("int")
    piece_token_ids = substring(
        "token_ids", start_byte, (col("length") * _ID_BYTES).cast("int")
    )
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    return pieces.withColumn("token_ids", piece_token_ids)


def _get_cached_tokenizer(cache: dict) -> WordwiseTokenizer:
    if "tokenizer" not in cache:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache["tokenizer"] = WordwiseTokenizer(cache["definition"])
    return cache["tokenizer"]


def _to_record_batch(
    bins: Iterable[tuple[int, list[Piece]]], layout: pa.Schema
) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in bins:
        piece_metadata, offset = [], 0
        for doc_id, start, doc_tokens, ids in pieces:
            piece_metadata.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        token_ids = b"".join(piece.ids for piece in pieces)
        rows.append(
            dict(
                zip(
                    layout.names,
                    (sequence_id, offset, token_ids, piece_metadata),
                    strict=True,
                )
            )
        )
    return pa.RecordBatch.from_pylist(rows, layout)
