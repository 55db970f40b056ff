"""Embed small sorted lists as literals in a query plan and search them."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType


def array_literal(items: Sequence[object], item_type: DataType) -> Column:
    """Build an array literal as a single plan node; ``F.lit`` would create one per item."""
    return from_json(lit(json.dumps(items, default=str)), ArrayType(item_type))


def bucket_index(
    value: Column, bounds: Sequence[object], bound_type: DataType
) -> Column:
    """Count the ascending ``bounds`` less than or equal to ``value``, using binary search."""
    bounds_array = array_literal(bounds, bound_type)
    strides = [1 << bit for bit in reversed(range(max(len(bounds), 1).bit_length()))]

    def bisect_step(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return when(get(bounds_array, candidate - 1) <= value, candidate).otherwise(
            index
        )

    return aggregate(lit(strides), lit(0), bisect_step)
