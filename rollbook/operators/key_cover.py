"""Build a compact predicate from any number of keys to enable Parquet data skipping.

A join does not push the other side's keys down to the scan. A *cover* provides that filter: a
bounded list of spans containing all the keys. It may match other keys too, so the join is still
required.
"""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright
from pyspark.sql.types import IntegralType

from rollbook.functions.text import quote_identifier

# Maximum spans to collect. Nearby spans are merged by dropping more low-order bits until they fit.
MAX_SPANS = 20_000
BITS_PER_MERGE = 8

# Predicate size limits: ranges for min/max statistics, and IN-list keys for Bloom filters.
MAX_RANGES = 32
MAX_LISTED_KEYS = 1_000


class KeyCover(NamedTuple):
    """Sorted, disjoint key spans, each an inclusive ``(min, max)`` pair."""

    spans: list[tuple[int, int]]

    def ranges(self, max_ranges: int) -> list[tuple[int, int]]:
        """Merge the spans into at most ``max_ranges`` ranges, splitting at the widest gaps."""
        if not self.spans:
            return []
        lows, highs = zip(*self.spans, strict=True)
        gap_indices = heapq.nlargest(
            max_ranges - 1, range(1, len(lows)), lambda i: lows[i] - highs[i - 1]
        )
        splits = [0, *sorted(gap_indices), len(lows)]
        return [
            (lows[start], highs[end - 1])
            for start, end in zip(splits, splits[1:], strict=False)
        ]

    def condition(self, column: str) -> Column:
        """Return a predicate matching all covered keys that Spark can push down to Parquet."""
        name = quote_identifier(column)
        range_predicates = [
            f"{name} >= {low}L AND {name} <= {high}L"
            for low, high in self.ranges(MAX_RANGES)
        ]
        in_range = expr(" OR ".join(range_predicates) or "false")
        key_literals = [
            f"{low}L" for low, high in self.spans[:MAX_LISTED_KEYS] if low == high
        ]
        if not key_literals or len(key_literals) < len(self.spans):
            return in_range
        return expr(f"{name} IN ({', '.join(key_literals)})") & in_range


def has_integer_key(rows: DataFrame, key: str) -> bool:
    """Return whether the ``key`` column has an integral type."""
    return isinstance(rows.schema[key].dataType, IntegralType)


def build_key_cover(keys: DataFrame, key: str) -> KeyCover:
    """Build a cover of the integer column ``key``, exact for up to ``MAX_SPANS`` distinct keys."""
    non_null_df = keys.select(col(key).cast("bigint").alias("key")).dropna()
    for shift in count(0, BITS_PER_MERGE):
        spans_df = non_null_df.groupBy(shiftright("key", shift)).agg(
            F.min("key"), F.max("key")
        )
        spans = spans_df.limit(MAX_SPANS + 1).collect()
        if len(spans) <= MAX_SPANS:
            return KeyCover(sorted((low, high) for _, low, high in spans))


def prune_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Prune the scan of ``table`` to a superset of the rows whose ``key`` is in ``keys``.

    Files sorted by key are skipped using min/max statistics, and others using Bloom filters.
    Non-integer keys disable pruning.
    """
    if not (has_integer_key(table, key) and has_integer_key(keys, key)):
        return table
    return table.filter(build_key_cover(keys, key).condition(key))
