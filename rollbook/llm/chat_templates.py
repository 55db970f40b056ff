"""Chat templates that render and parse conversation turns using column expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from rollbook.llm.turns import ASSISTANT, SYSTEM, USER

# Start and end markers for each standard role.
DEFAULT_MARKS = {
    SYSTEM: ("<<SYS>>", "<</SYS>>"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    r"""The control strings that define a chat format.

    Text is escaped by doubling backslashes and inserting a backslash after the first character of
    each control string, as in ``<\/s>``. Escaping is reversible and prevents text from closing its
    turn or opening another.

    Attributes:
        opening: The marker that starts a conversation.
        marks: The start and end markers for each role.
        other: Fallback markers for other roles: before the role, before the text, after the text.
        reserved: Additional strings to escape, such as a tokenizer's special tokens.
    """

    opening: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(default_factory=DEFAULT_MARKS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        start_markers = [*(start for start, _ in self.marks.values()), self.other[0]]
        other_markers = [
            self.opening,
            *(end for _, end in self.marks.values()),
            *self.other[1:],
        ]
        if len(set(start_markers)) < len(start_markers) or set(start_markers) & set(
            other_markers
        ):
            raise ValueError(
                "Each role needs a start mark that is used for nothing else."
            )
        for control in self.controls:
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters or more, and no backslash."
                )
            for other in self.controls:
                suffixes = [control[i:] for i in range(control == other, len(control))]
                if any(
                    suffix.startswith(other) or other.startswith(suffix)
                    for suffix in suffixes
                ):
                    raise ValueError(
                        f"The control strings {control!r} and {other!r} can overlap."
                    )

    @property
    def controls(self) -> list[str]:
        """All distinct control strings."""
        markers = chain.from_iterable(self.marks.values())
        return list(
            dict.fromkeys([self.opening, *markers, *self.other, *self.reserved])
        )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        escaped = replace(text, lit("\\"), lit("\\\\"))
        for control in self.controls:
            escaped = replace(
                escaped, lit(control), lit(f"{control[0]}\\{control[1:]}")
            )
        # Fast path: most texts contain none of these characters, which is much cheaper to check.
        first_chars = sorted({"\\", *(control[0] for control in self.controls)})
        return when(reduce(or_, map(text.contains, first_chars)), escaped).otherwise(
            text
        )

    def unescape(self, escaped: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        unescaped = regexp_replace(escaped, r"(?s)\\(.)", "$1")
        return when(escaped.contains("\\"), unescaped).otherwise(escaped)

    def render(self, turn: Column) -> Column:
        """Render a turn as a struct of ``role``, ``head``, escaped ``body`` and ``tail``."""
        role = turn["role"]
        fallback_head = concat(
            lit(self.other[0]), self.escape(role), lit(self.other[1])
        )
        heads = [when(role == name, start) for name, (start, _) in self.marks.items()]
        tails = [when(role == name, end) for name, (_, end) in self.marks.items()]
        return struct(
            role.alias("role"),
            coalesce(*heads, fallback_head).alias("head"),
            self.escape(turn["text"]).alias("body"),
            coalesce(*tails, lit(self.other[2])).alias("tail"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse the ``role`` and ``text`` of each turn using only the formatted text."""
        start_markers = [*(start for start, _ in self.marks.values()), self.other[0]]

        def strip_markers(raw_turn: Column, start: str, end: str) -> Column:
            return substring(
                raw_turn, len(start) + 1, length(raw_turn) - len(start + end)
            )

        def build_turn(role: Column, body: Column) -> Column:
            return struct(role.alias("role"), self.unescape(body).alias("text"))

        def parse_turn(raw_turn: Column) -> Column:
            role_cases = [
                when(
                    raw_turn.startswith(start),
                    build_turn(lit(role), strip_markers(raw_turn, start, end)),
                )
                for role, (start, end) in self.marks.items()
            ]
            role_and_body = split(
                strip_markers(raw_turn, self.other[0], self.other[2]),
                re.escape(self.other[1]),
            )
            return coalesce(
                *role_cases,
                build_turn(self.unescape(get(role_and_body, 0)), get(role_and_body, 1)),
            )

        start_pattern = "|".join(map(re.escape, start_markers))
        first_chars = re.escape("".join(sorted({start[0] for start in start_markers})))
        turn_pattern = (
            f"(?s)(?:{start_pattern})(?:[^{first_chars}]++|(?!{start_pattern}).)*+"
        )
        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 0), parse_turn
        )
