"""Encode batches of whole texts inside a task, with the span of characters of every token."""

from __future__ import annotations

import json
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.arrays import flatten_bytes, lengths_to_offsets
from rollbook.llm.tokens import WordwiseTokenizer


class TokenBatch(NamedTuple):
    """The tokens of all texts end to end, and the ``bounds`` between the texts among them.

    ``starts`` and ``stops`` count code points from the beginning of the first text. A token that
    has only some bytes of a character spans all of it.
    """

    ids: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


class OffsetTokenizer:
    """Gives the ids and offsets of a ``tokenizers`` definition that has no post-processor.

    The tokens of a plain byte-level tokenizer spell the text byte for byte. Their offsets are then
    the running sum of their widths, so each distinct word has to be encoded only once. Any other
    tokenizer is asked for its offsets.
    """

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        self._general = (
            None if _is_plain_byte_level(parsed) else Tokenizer.from_str(definition)
        )
        if self._general is None:
            self._wordwise = WordwiseTokenizer(
                json.dumps(parsed | {"added_tokens": []})
            )
            self._added = {
                token["content"]: token["id"] for token in parsed["added_tokens"]
            }
            longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
            self._splitter = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
            widths = {
                number: len(token) for token, number in parsed["model"]["vocab"].items()
            }
            widths |= {
                number: len(token.encode()) for token, number in self._added.items()
            }
            self._widths = np.zeros(max(widths) + 1, np.int64)
            self._widths[list(widths)] = list(widths.values())

    def encode(self, texts: pa.Array) -> TokenBatch:
        """The tokens of ``texts``, none of which may be null."""
        if self._general is not None:
            return self._reported(texts.to_pylist())
        ids, bounds = self._ids(texts.to_pylist())
        edges = lengths_to_offsets(self._widths[ids])
        # Bytes of the form 10xxxxxx continue a character, and so do not count.
        continuing = np.flatnonzero(flatten_bytes(texts)[0] >> 6 == 0b10)
        starts = edges[:-1] - np.searchsorted(continuing, edges[:-1], "right")
        return TokenBatch(
            ids, starts, edges[1:] - np.searchsorted(continuing, edges[1:]), bounds
        )

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A line feed, which is always one token, holds the place of each added token."""
        split = [self._splitter.split(text) for text in texts]
        pieces = pa.array(list(chain.from_iterable(split)), pa.string())
        added = pc.index_in(pieces, pa.array(list(self._added), pa.string()))
        ids, firsts = self._wordwise.encode(pc.if_else(added.is_valid(), "\n", pieces))
        ids = ids.astype(np.int32)
        numbers = np.array(list(self._added.values()), np.int32)
        ids[firsts[np.flatnonzero(added.is_valid())]] = numbers[
            added.drop_null().to_numpy()
        ]
        return ids, firsts[lengths_to_offsets(list(map(len, split)))]

    def _reported(self, texts: list[str]) -> TokenBatch:
        encodings = [
            self._general.encode(text, add_special_tokens=False) for text in texts
        ]
        counts = np.fromiter(map(len, encodings), np.int64)
        ids = np.fromiter(chain.from_iterable(one.ids for one in encodings), np.int32)
        spans = np.array([span for one in encodings for span in one.offsets], np.int64)
        shift = np.repeat(lengths_to_offsets(list(map(len, texts)))[:-1], counts)
        return TokenBatch(
            ids, *(spans.reshape(-1, 2).T + shift), lengths_to_offsets(counts)
        )


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    trims = ("lstrip", "rstrip", "single_word")
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and not splitter.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token[trim] for token in definition["added_tokens"] for trim in trims
        )
    )
