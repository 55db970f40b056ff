"""Measure fingerprint sensitivity to edits, using unrelated texts as a similarity baseline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from rollbook.functions.search import array_literal, bucket_index
from rollbook.llm.corpus import null_to_empty, get_shuffle_partitions
from rollbook.llm.fingerprints import fingerprint_similarity, order_minhash

_RANGES_PER_TASK = 8
_MAX_LONG = 2**63 - 1


def compare_with_edits(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compare each text's fingerprint with those of an edited copy and of the next document.

    ``edit_fn`` builds the copy from the current and next texts. To detect such edits, choose a
    threshold between the resulting similarities, ``near_edited`` and ``near_next``. The result also
    includes ``doc_id``, ``text``, ``fingerprint``, the ``edited`` text and ``edited_fingerprint``.

    Documents are ordered by id, wrapping around from the last to the first. Texts are never
    truncated, and null text is treated as empty. Null ids sort last, ties are broken by text hash,
    and duplicate rows are preserved. Other columns are ignored. Empty input gives an empty result.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    paired = _with_next_row(order_minhash(texts), "text", "fingerprint")
    edited = paired.withColumn("edited", edit_fn(col("text"), col("next_text")))
    return order_minhash(edited, "edited", "edited_fingerprint").select(
        *("doc_id", "text", "fingerprint", "edited", "edited_fingerprint"),
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next_fingerprint").alias("near_next"),
    )


def _with_next_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``next_<column>`` from the next row in id order, wrapping around at the end.

    Rows are range-partitioned by id, and those with a range's minimum id are replicated to the
    previous range, which avoids a global window.
    """
    n_partitions = get_shuffle_partitions(docs)
    keyed = docs.withColumn(
        "place", coalesce(col("doc_id").cast("long"), lit(_MAX_LONG))
    )
    quantiles = [
        i / (n_partitions * _RANGES_PER_TASK)
        for i in range(n_partitions * _RANGES_PER_TASK)
    ]
    bounds = sorted(
        set(keyed.agg(percentile_approx("place", quantiles)).first()[0] or [])
    )
    ranges = keyed.groupBy(
        bucket_index(col("place"), bounds, LongType()).alias("range")
    )
    range_starts = sorted(
        row.first for row in ranges.agg(F.min("place").alias("first")).collect()
    )

    range_index = col("own")
    is_range_start = col("place") == get(
        array_literal(range_starts, LongType()), range_index
    )
    range_offsets = when(is_range_start, array(lit(0), lit(1))).otherwise(array(lit(0)))
    window = Window.partitionBy("range").orderBy("visiting", "place", "tie")
    return (
        keyed.withColumn(
            "own", bucket_index(col("place"), range_starts, LongType()) - 1
        )
        .withColumn("tie", xxhash64("text"))
        .withColumn("visiting", explode(range_offsets))
        .withColumn(
            "range", pmod(range_index - col("visiting"), lit(max(len(range_starts), 1)))
        )
        .repartition(n_partitions, "range")
        .withColumns({f"next_{name}": lead(name).over(window) for name in columns})
        .filter(col("visiting") == 0)
    )
