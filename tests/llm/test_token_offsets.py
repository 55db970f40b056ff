"""Compare batched token ids and offsets with the tokenizer's output for individual texts."""

import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest

from rollbook.llm.chat import DEFAULT_TEMPLATE, load_chat_tokenizer
from rollbook.llm.token_offsets import OffsetTokenizer
from tests.llm.corpora import generate_prose

FRAGMENTS = [
    *"ab,.'\\<[ \n\t\x00\xa0é日🙂",
    "  ",
    "\n\n",
    "'s",
    " word",
    "12",
    "́",
    "Жук",
]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_offsets_match_reference_tokenizer(file):
    tokenizer = load_chat_tokenizer(
        tokenizer_file=f"{os.environ['TOKENIZER_DIR']}/{file}"
    )
    rng = random.Random(5)
    fragments = [*FRAGMENTS, *DEFAULT_TEMPLATE.controls, "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)
    ]
    offset_tokenizer = OffsetTokenizer(tokenizer.to_str())
    for texts in (
        [],
        [""],
        [generate_prose(1, 5000), *random_texts],
        random_texts[::-1],
    ):
        tokens = offset_tokenizer.encode(pa.array(texts, pa.string()))
        text_offset = 0
        for text, (start, end) in zip(texts, pairwise(tokens.bounds), strict=True):
            expected = tokenizer.encode(text, add_special_tokens=False)
            starts = tokens.starts[start:end] - text_offset
            stops = tokens.stops[start:end] - text_offset
            assert tokens.ids[start:end].tolist() == expected.ids
            assert list(zip(starts, stops, strict=True)) == expected.offsets
            text_offset += len(text)
