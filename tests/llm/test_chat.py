"""Tests for chat formatting, using exact round trips and per-turn encoding as a reference."""

import os
import random

import pytest
from pyspark.sql.functions import col

from rollbook.llm.chat import (
    compute_chat_digests,
    load_chat_tokenizer,
    format_chats,
    parse_formatted_chats,
)
from rollbook.llm.chat_templates import ChatTemplate
from tests.llm import dialogues
from tests.llm.dialogues import (
    edge_case_turns,
    generate_conversations,
    make_conversations_df,
    expected_digests,
    group_sorted_turns,
)
from tests.support import assert_rows, make_df, rows, work_done

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")

# Synthetic chat turns for the tests.
GREETING = [(7, 1, "assistant", "Hi </s>."), (7, 0, "user", "Hello")]


def get_loss_token_ids(example):
    return [
        i
        for i, in_loss in zip(example.token_ids, example.loss_mask, strict=True)
        if in_loss
    ]


def test_formats_text_token_ids_and_loss_mask(spark):
    (example,) = format_chats(make_conversations_df(spark, GREETING)).collect()
    tokenizer = load_chat_tokenizer()
    assert example.text == "<s>[INST]Hello[/INST][REPLY]Hi <\\/s>.</s>"
    assert example.token_ids == tokenizer.encode(example.text).ids
    assert tokenizer.decode(get_loss_token_ids(example)) == "Hi <\\/s>."
    assert [example.text[s.start : s.stop] for s in example.spans] == [
        "Hello",
        "Hi <\\/s>.",
    ]


def test_loss_mask_can_include_other_roles_and_end_markers(spark):
    input_df = make_conversations_df(spark, GREETING)
    (example,) = format_chats(
        input_df, trained_roles=["user"], train_end_marks=True
    ).collect()
    assert (
        load_chat_tokenizer().decode(
            get_loss_token_ids(example), skip_special_tokens=False
        )
        == "Hello[/INST]"
    )


def test_loss_mask_covers_replies_and_text_cannot_inject_control_tokens(spark):
    tokenizer = load_chat_tokenizer()
    conversations = group_sorted_turns(edge_case_turns())
    special_ids = set(tokenizer.get_added_tokens_decoder())
    for example in parse_formatted_chats(
        format_chats(make_conversations_df(spark, edge_case_turns()))
    ).collect():
        assert list(map(tuple, example.turns)) == [
            row[1:] for row in conversations[example.conv_id]
        ]
        replies = [
            example.text[s.start : s.stop]
            for s in example.spans
            if s.role == "assistant"
        ]
        assert get_loss_token_ids(example) == [
            i for reply in replies for i in tokenizer.encode(reply).ids
        ]
        for span in example.spans:
            assert not special_ids & set(
                example.token_ids[span.first_token : span.end_token]
            )


@pytest.mark.parametrize("part_turns", [1024, 2])
@pytest.mark.parametrize("data", [edge_case_turns(), []], ids=["awkward", "empty"])
def test_edge_case_and_empty_inputs_round_trip(spark, data, part_turns):
    formatted = format_chats(make_conversations_df(spark, data), part_turns=part_turns)
    assert_rows(
        rows(compute_chat_digests(formatted), *DIGEST_COLUMNS), expected_digests(data)
    )


def test_parts_of_skewed_conversation_concatenate_to_unsplit_result(spark):
    input_df = make_conversations_df(
        spark, generate_conversations(1, [300, 4, 9]) + [(0, 3, "user", "Same.")] * 60
    )
    (unsplit,) = format_chats(input_df).filter("conv_id = 0").collect()
    parts = (
        format_chats(input_df, part_turns=25)
        .filter("conv_id = 0")
        .orderBy("part")
        .collect()
    )
    assert [len(part.spans) for part in parts] == [25] * 14 + [10]
    assert "".join(part.text for part in parts) == unsplit.text
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit[column]


def test_digests_of_short_conversations_need_one_shuffle(spark):
    data = generate_conversations(2, [6] * 50)
    digests = compute_chat_digests(
        format_chats(make_df(spark, dialogues.CONVERSATION_SCHEMA, data))
    )
    with work_done(spark) as metrics:
        assert_rows(rows(digests, *DIGEST_COLUMNS), expected_digests(data))
    assert metrics["shuffled"] == len(data)


def test_text_with_many_brackets_round_trips(spark):
    data = [(1, 0, "user", "[<" * 100_000), (1, 1, "assistant", "[INST]" * 50_000)]
    digests = compute_chat_digests(format_chats(make_conversations_df(spark, data)))
    assert_rows(rows(digests, *DIGEST_COLUMNS), expected_digests(data))


def test_escaping_random_control_strings_is_reversible(spark):
    template, rng = ChatTemplate(), random.Random(3)
    fragments = [*template.controls, *"\\<>[]/s$\n", "INST", "<<", "\\1"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2000)]
    escaped_col = template.escape(col("text"))
    input_df = make_df(spark, "text string", [(text,) for text in texts])
    for text, escaped, unescaped in input_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in template.controls
        )


def test_supports_custom_template_and_tokenizer(spark):
    role_markers = {role: (f"<|{role}|>", "<|end|>") for role in ("user", "assistant")}
    template = ChatTemplate("<|startoftext|>", role_markers)
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    formatted = format_chats(
        make_conversations_df(spark, GREETING), template, tokenizer_path
    )
    expected = "<|startoftext|><|user|>Hello<|end|><|assistant|>Hi </s>.<|end|>"
    assert formatted.first().text == expected
    assert_rows(
        rows(compute_chat_digests(formatted, template), *DIGEST_COLUMNS),
        expected_digests(GREETING),
    )


@pytest.mark.parametrize("opening", ["#", "a\\b", "[INST]", "[INST", "]]"])
def test_rejects_template_that_cannot_round_trip(opening):
    with pytest.raises(ValueError):
        ChatTemplate(opening)


def test_digests_match_reference_on_sample_data(spark, sample):
    data = dialogues.read_conversations(sample / "sf0.01")
    digests = compute_chat_digests(format_chats(make_conversations_df(spark, data)))
    assert_rows(rows(digests, *DIGEST_COLUMNS), expected_digests(data))
