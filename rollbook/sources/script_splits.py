"""Break each input split of a SQL script into statement fragments.

This module is pickled by value and shipped with the task. A lexer *state* identifies the quote or
comment, if any, that is open at the start of a line, as an index into ``LEXER_STATES``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEXER_STATES = (b"", b"'", b"/*")

Split = tuple[str, int]

# Matches up to a terminating semicolon, or up to an unclosed quote or comment.
_STATEMENT_BODY = re.compile(
    rb"(?:[^';/-]++|'[^']*+'|--[^\n]*+|/\*.*?\*/|/(?!\*)|-)*+", re.DOTALL
)

_FRAGMENT_SCHEMA = pa.schema(
    {"file": "string", "joint": "int64", "offset": "int64", "text": "binary"}
)


def cut(text: bytes, state: int) -> tuple[list[bytes], int]:
    """Split complete lines at statement terminators and return the fragments and end state.

    Every fragment except the last ends in a semicolon.
    """
    text = LEXER_STATES[state] + text
    start = len(LEXER_STATES[state])
    end = -1
    fragments = []
    while text[(end := _STATEMENT_BODY.match(text, end + 1).end()) : end + 1] == b";":
        fragments.append(text[start : end + 1])
        start = end + 1
    return [*fragments, text[start:]], [token[:1] for token in LEXER_STATES].index(
        text[end : end + 1]
    )


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's end state and whether it ends a statement, for every start state."""
    for (file, offset), chunks in _iter_splits(batches):
        states, ends = list(range(len(LEXER_STATES))), [False] * len(LEXER_STATES)
        for chunk in chunks:
            lexed = {state: cut(chunk, state) for state in set(states)}
            ends = [
                end or len(lexed[state][0]) > 1
                for state, end in zip(states, ends, strict=True)
            ]
            states = [lexed[state][1] for state in states]
        summary = {"file": file, "offset": offset, "states": states, "ends": ends}
        yield pa.RecordBatch.from_pylist([summary])


def cut_splits(
    openings: Mapping[Split, tuple[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's fragments, given its start state and the ``joint`` of its first fragment.

    ``joint`` is the grouping key for the fragments of a statement that may span splits. Fragments
    with a null ``joint`` are complete statements.
    """

    def build_batch(group_key: int | None, texts: list[bytes]) -> pa.RecordBatch:
        key_columns = [[value] * len(texts) for value in (file, group_key, offset)]
        return pa.record_batch([*key_columns, texts], schema=_FRAGMENT_SCHEMA)

    for (file, offset), chunks in _iter_splits(batches):
        (state, group_key), remainder, is_first = openings[file, offset], b"", True
        for chunk in chunks:
            fragments, state = cut(chunk, state)
            *terminated, remainder = [remainder + fragments[0], *fragments[1:]]
            if terminated and is_first:
                yield build_batch(group_key, [terminated.pop(0)])
                group_key, is_first = offset, False
            yield build_batch(None, terminated)
        yield build_batch(group_key, [remainder])


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterable[bytes]]]:
    """Yield each split with an iterator over its text, one chunk per record batch."""
    for split, group in groupby(_iter_split_bytes(batches), itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _iter_split_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, bytes]]:
    for batch in filter(len, batches):
        key_columns = batch["file"], batch["offset"]
        is_boundary = pc.or_(*[pc.not_equal(col[1:], col[:-1]) for col in key_columns])
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            lines = batch["line"][start:end].to_pylist()
            yield tuple(col[start].as_py() for col in key_columns), b"\n".join(
                [*lines, b""]
            )
