"""Tokenize batches of texts inside a task, asking the tokenizer only once for each word."""

from __future__ import annotations

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

# The memory of known words is cleared when it grows beyond this many bytes.
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 4096


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


# All white space outside ASCII starts with one of the last four bytes in UTF-8.
_MAYBE_SPACE = _byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_LETTER = _byte_mask(bytes(range(ord("a"), ord("z") + 1)))

# Latin and Cyrillic words, which a byte-level tokenizer passes to its model in one piece.
_SIMPLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# The byte-level alphabet: a visible byte stands for itself, and the others count up from U+0100.
_VISIBLE = _byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
)
_ALPHABET = np.where(_VISIBLE, np.arange(256), 0xFF + np.cumsum(~_VISIBLE)).astype(
    "<u2"
)


class WordwiseTokenizer:
    """Gives the ids of a ``tokenizers`` definition, without special tokens added.

    A plain byte-level tokenizer never merges across a space that stands before a visible
    character, or across a letter and a following comma or full stop. Texts are cut there, and each
    distinct piece is encoded once; a simple word directly by the tokenizer's model. Any other
    tokenizer is given whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets between texts. Null counts as empty."""
        data, bounds = flatten_bytes(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            marks = np.flatnonzero((data == ord(",")) | (data == ord(".")))
            is_cut[spaces] = ~_MAYBE_SPACE[data[spaces + 1]]
            is_cut[marks] = _LETTER[data[marks - 1]]
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)

        words = to_binary_array(data, cuts).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)]
        return ids.flatten().to_numpy(), offsets

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # The hash table is built for the smaller side.
        recalled = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        places = np.full(len(distinct), -1)
        places[recalled[recalled >= 0]] = np.flatnonzero(recalled >= 0)
        unknown = np.flatnonzero(places < 0)
        new = distinct.take(unknown).cast(pa.string())
        simple = (
            np.asarray(pc.match_substring_regex(new, _SIMPLE_WORD_PATTERN))
            & self._by_word
        )
        words, ids = [self._words], [self._ids]
        for chosen, ask in (
            (unknown[simple], self._ask_model),
            (unknown[~simple], self._ask),
        ):
            places[chosen] = sum(map(len, words)) + np.arange(len(chosen))
            for first in range(0, len(chosen), _WORDS_PER_CALL):
                words.append(distinct.take(chosen[first : first + _WORDS_PER_CALL]))
                ids.append(ask(words[-1]))
        self._words, self._ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        return self._ids.take(places)

    def _ask(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_pylist()
        encoded = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        lists = [encoding.ids for encoding in encoded]
        offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64))
        return pa.LargeListArray.from_arrays(
            offsets, np.fromiter(chain(*lists), np.uint32)
        )

    def _ask_model(self, words: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(words)
        spelled = _ALPHABET[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for start, end in pairwise(bounds.tolist()):
            ids += [token.id for token in tokenize(spelled[start:end])]
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            np.array(offsets), np.array(ids, np.uint32)
        )


def _splits_at_words(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and all(
            re.fullmatch(r"<[^ ,.]*>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )
