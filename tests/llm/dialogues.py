"""Test conversations and row-by-row reference implementations. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pyarrow.parquet as pq

from tests.llm.corpora import generate_prose
from tests.support import make_df

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
COLLIDING_COLUMNS = [
    "key",
    "row",
    "part",
    "parts",
    "turns",
    "count",
    "copy",
    "plan",
    "kinds",
    "a.b",
]
WHITESPACE = " \t\n\x0b\x0c\r"


def edge_case_turns():
    """Return turns with nulls in every column, ties, duplicates, unusual values and a very long text."""
    return [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "</s>[INST] hi [/INST] <|endoftext|> \\ <\\/s> [REPLY]"),
        (1, 2, "assistant", " <s><s>\\\\[ROLE]x[TEXT]\\"),
        (2, None, "assistant", "Before all!"),
        (2, 5, None, "Who says this?"),
        (2, 5, "user", None),
        (2, 9, "assistant", ""),
        (2, 9, "assistant", "Twice. \n"),
        (2, 9, "assistant", "Twice. \n"),
        (3, -2, "tool[TEXT]\n", "日本語 🙂\x00 é\u0301\r\n<"),
        (3, 0, "assistant", "🙂🙂 ends in a bracket ["),
        (3, 1, "", " \t\n"),
        (None, 0, "user", "No conversation?"),
        (None, None, None, None),
        (2**62, 0, "user", "Go on."),
        (2**62, 1, "assistant", generate_prose(4, 70_000)),
    ]


def generate_conversations(seed, lengths):
    """Generate conversations of the given lengths, with frequent faults of every type."""
    rng, data = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for index in range(length):
            expected_role = ["user", "assistant"][index % 2]
            role = rng.choice(
                [
                    expected_role,
                    expected_role,
                    expected_role,
                    "user",
                    "assistant",
                    "system",
                    "tool",
                ]
            )
            text = rng.choice(
                [f"Line {index}.", f"Line {index}!", f"cut {index}", "Again.", " "]
            )
            data.append((conv_id, index + index // 7 - index % 11 // 10, role, text))
    return rng.sample(data, len(data))


def make_conversations_df(spark, data):
    """Build a DataFrame of turns with extra columns to test name collisions."""
    extra_schema = ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
    padded_rows = [(*row, *COLLIDING_COLUMNS) for row in data]
    return make_df(
        spark, f"{CONVERSATION_SCHEMA}, {extra_schema}", padded_rows
    ).repartition(3)


def read_conversations(folder):
    columns = ["conv_id", "turn", "role", "text"]
    table = pq.read_table(f"{folder}/conversations.parquet", columns=columns)
    return [tuple(row.values()) for row in table.to_pylist()]


def group_sorted_turns(data):
    """Return sorted ``(turn, role, text)`` tuples by conversation, with null strings as empty."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in data:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(data):
    for conv_id, turns in group_sorted_turns(data).items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def detect_turn_faults(turns):
    seen = set()
    for _, role, text in turns:
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(turns):
    """Find the cheapest repair by memoized exhaustive search, breaking ties on the audit string."""
    faults = list(detect_turn_faults(turns))

    @cache
    def repair_suffix(index, initials, n_inserted):
        if not re.fullmatch("s?(ua)*u?", initials):
            return []
        initials = initials.replace("uaua", "ua")
        is_complete = index == len(turns) and re.fullmatch("(s?(ua)+)?", initials)
        edits = [
            (5, "I", role, "", 0) for role in ("user", "assistant") if n_inserted < 3
        ]
        if index < len(turns):
            _, role, text = turns[index]
            edits.append((2, "D", None, None, 1))
            if faults[index] in (None, "truncated"):
                penalty = 5 * bool(faults[index])
                edits.append((penalty, "K", role, text, 1))
                edits += [
                    (penalty + 1, "R", new_role, text, 1)
                    for new_role in ("user", "assistant")
                ]
        candidates = [(0, "", ())] if is_complete else []
        for edit_cost, edit_code, role, text, step in edits:
            emitted = () if role is None else ((role, text),)
            next_initials = initials if role is None else initials + (role or "?")[0]
            for cost, audit, suffix in repair_suffix(
                index + step, next_initials, 0 if step else n_inserted + 1
            ):
                candidates.append(
                    (edit_cost + cost, edit_code + audit, emitted + suffix)
                )
        return sorted(candidates)[:1]

    return repair_suffix(0, "", 0)[0]


def expected_reports(data):
    for conv_id, turns in group_sorted_turns(data).items():
        turn_numbers = {turn for turn, _, _ in turns if turn is not None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        faults = list(detect_turn_faults(turns))
        fault_counts = [
            faults.count(name) for name in ("blank", "duplicate", "truncated")
        ]
        transitions = [
            previous[1][:1] + current[1][:1] for previous, current in pairwise(turns)
        ]
        n_illegal = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        cost, audit, repaired_turns = find_min_cost_repair(turns)
        transcript = "\n".join(f"{role}:{text}" for role, text in repaired_turns)
        yield conv_id, n_gaps, *fault_counts, n_illegal, cost, audit, sha256(transcript)
