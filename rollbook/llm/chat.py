"""Format conversations for fine-tuning, with loss masks aligned by character offsets.

Each conversation is rendered in full and tokenized once, because tokenizing turns separately could
produce different ids than the model sees at inference. The tokenizer reports each token's character
span, and binary search finds the tokens that overlap each turn. Control strings are single special
tokens, so no token crosses the boundary of a turn's text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)
from tokenizers import Tokenizer

from rollbook.llm.arrays import lengths_to_offsets, ranges, rebatch_by_text_size
from rollbook.llm.chat_templates import ChatTemplate
from rollbook.llm.corpus import limit_arrow_batches
from rollbook.llm.packing import DEFAULT_TOKENIZER
from rollbook.llm.token_offsets import OffsetTokenizer
from rollbook.llm.turns import (
    ASSISTANT,
    PART_TURNS,
    PART_COLUMNS,
    collect_turns,
    summarize_parts,
)

DEFAULT_TEMPLATE = ChatTemplate()

_BATCH_BYTES = 1 << 19
_ALIGNMENT_SCHEMA = (
    "token_ids array<int>, token_starts array<int>, loss_mask array<boolean>,"
    " spans array<struct<role string, start int, stop int, first_token int, end_token int>>"
)


def load_chat_tokenizer(
    template: ChatTemplate = DEFAULT_TEMPLATE, tokenizer_file: str | None = None
) -> Tokenizer:
    """Load a tokenizer and append any missing control strings to its vocabulary as special tokens.

    ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A post-processor may trim whitespace from offsets, and the template already adds all markers.
    tokenizer.post_processor = None
    tokenizer.add_special_tokens(template.controls)
    return tokenizer


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    tokenizer_file: str | None = None,
    trained_roles: Sequence[str] = (ASSISTANT,),
    train_end_marks: bool = False,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Build one example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, the formatted ``text``, its ``token_ids`` from ``load_chat_tokenizer``,
    their ``token_starts`` in code points, the ``loss_mask``, and the ``spans`` of each turn's text
    in code points and tokens. The mask covers the text of ``trained_roles``. With
    ``train_end_marks`` it also covers their end markers, which teach the model to stop.

    Conversations with more than ``part_turns`` turns are split into multiple rows, numbered by
    ``part`` out of ``parts``. Concatenating their texts, ids and masks gives the full conversation.

    Texts are never truncated. A null role or text is treated as empty, and an empty text produces
    markers but no content tokens. Turns are sorted nulls first, with ties broken by role and text,
    and duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = load_chat_tokenizer(template, tokenizer_file)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    template = replace(
        template, reserved=tuple(t.content for t in added_tokens if t.special)
    )
    spark = conversations.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    @arrow_udf(_ALIGNMENT_SCHEMA)
    def align(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_text_size(
            map(pa.RecordBatch.from_struct_array, columns), _BATCH_BYTES
        ):
            yield _tokenize_and_align(
                batch,
                _get_cached_tokenizer(tokenizer_bc.value),
                trained_roles,
                train_end_marks,
            )

    segments = flatten(
        transform("turns", lambda t: array(t["head"], t["body"], t["tail"]))
    )
    opening = when(col("part") == 0, template.opening).otherwise("")
    lengths = transform("pieces", lambda segment: F.length(segment)).alias("lengths")
    limit_arrow_batches(spark)
    return (
        collect_turns(conversations, part_turns)
        .all.withColumn("turns", transform("turns", lambda turn: template.render(turn)))
        .withColumn("pieces", array_prepend(segments, opening))
        .withColumn("text", array_join("pieces", ""))
        .withColumn(
            "aligned", align(struct("text", lengths, col("turns.role").alias("roles")))
        )
        .select(*PART_COLUMNS, "text", "aligned.*")
    )


def parse_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add ``turns`` parsed from the formatted text and ``loss_text`` selected by the loss mask.

    Both are unescaped and computed without ``spans``, so they reflect what a trainer receives.
    """
    mask = col("loss_mask")

    def is_boundary(index: Column) -> Column:
        return get(mask, index).eqNullSafe(True) != get(mask, index - 1).eqNullSafe(
            True
        )

    def get_offset(index: Column) -> Column:
        return coalesce(get("token_starts", index), F.length("text"))

    def extract_loss_span(start: Column, index: Column) -> Column:
        length = get("edges", index + 1) - start
        return when(index % 2 == 0, substring("text", start + 1, length))

    boundaries = transform(
        F.filter(sequence(lit(0), size(mask)), is_boundary), get_offset
    )
    loss_text = array_join(transform("edges", extract_loss_span), "")
    columns = {
        "turns": template.parse(col("text")),
        "loss_text": template.unescape(loss_text),
    }
    return (
        formatted_df.withColumn("edges", boundaries).withColumns(columns).drop("edges")
    )


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of the ``parse_formatted_chats`` output.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline, so it can be
    compared with the source rows without transferring any text.
    """
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    parts_df = parse_formatted_chats(formatted_df, template).select(
        *PART_COLUMNS,
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        col("loss_text").alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        size("token_ids").cast("long").alias("n_tokens"),
    )
    return summarize_parts(parts_df, hashed={"turns_sha256": "", "loss_sha256": ""})


def _get_cached_tokenizer(cache: dict) -> OffsetTokenizer:
    if "tokenizer" not in cache:
        cache["tokenizer"] = OffsetTokenizer(cache["definition"])
    return cache["tokenizer"]


def _tokenize_and_align(
    batch: pa.RecordBatch,
    tokenizer: OffsetTokenizer,
    trained_roles: Sequence[str],
    train_end_marks: bool,
) -> pa.StructArray:
    """Tokenize rendered texts and find each turn's token span with a vectorized binary search."""
    tokens = tokenizer.encode(batch["text"])
    roles = batch["roles"].flatten()
    turn_offsets = lengths_to_offsets(batch["roles"].value_lengths().to_numpy())
    row_idx = np.repeat(np.arange(batch.num_rows), np.diff(turn_offsets))
    # A text's segments are the opening, followed by the head, body and tail of each turn.
    segment_offsets = lengths_to_offsets(batch["lengths"].flatten().to_numpy())
    opening_idx = 3 * turn_offsets[:-1] + np.arange(batch.num_rows)
    body_idx = 3 * np.arange(len(row_idx)) + row_idx + 2
    row_starts = segment_offsets[opening_idx]
    starts = segment_offsets[body_idx]
    stops = segment_offsets[body_idx + 1]
    first_tokens = np.searchsorted(tokens.stops, starts, "right")
    end_tokens = np.searchsorted(tokens.starts, stops, "left")

    is_trained = np.asarray(pc.is_in(roles, pa.array(list(trained_roles), roles.type)))
    mask = np.zeros(len(tokens.ids), bool)
    mask[
        ranges(
            first_tokens[is_trained],
            (end_tokens - first_tokens + train_end_marks)[is_trained],
        )
    ] = True

    positions = {
        "start": starts - row_starts[row_idx],
        "stop": stops - row_starts[row_idx],
        "first_token": first_tokens - tokens.bounds[row_idx],
        "end_token": end_tokens - tokens.bounds[row_idx],
    }
    spans = {"role": roles} | {
        name: pos.astype(np.int32) for name, pos in positions.items()
    }
    relative_starts = tokens.starts - np.repeat(row_starts, np.diff(tokens.bounds))
    list_fields = {
        "token_ids": (tokens.bounds, tokens.ids),
        "token_starts": (tokens.bounds, relative_starts.astype(np.int32)),
        "loss_mask": (tokens.bounds, mask),
        "spans": (turn_offsets, pa.record_batch(spans).to_struct_array()),
    }
    columns = [
        pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        for offsets, values in list_fields.values()
    ]
    return pa.StructArray.from_arrays(columns, list(list_fields))
