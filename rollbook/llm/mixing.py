"""Mix sources to target weights by weighted fair queueing, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from rollbook.llm.corpus import (
    join_by_document_key,
    document_key,
    unique_column_name,
    extract_words,
)
from rollbook.operators.numbering import number_rows
from rollbook.scratch import materialize

# Split each source's shuffled queue into 2 ** _STRIPE_BITS stripes, so that the cumulative sum
# of a large source is distributed across tasks.
_STRIPE_BITS = 12


class MixPlan(NamedTuple):
    """The per-source targets and sampling schedule of a mix.

    ``targets`` has ``source``, ``queue``, ``source_size`` and ``target``. ``schedule`` has one row
    for each time a document is sampled: its ``key`` and ``size``, the zero-based ``epoch``, the
    virtual ``finish_time``, and the ``position``, which is the total size of all preceding rows.
    """

    targets: DataFrame
    schedule: DataFrame


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``queue``, ``key`` and ``size``.

    The size is the word count unless an expression is given. Null or negative sizes become 0.
    """
    size = F.size(extract_words("text")) if size is None else size
    return materialize(
        docs.select(
            "doc_id",
            "source",
            _queue_key().alias("queue"),
            document_key("source").alias("key"),
            greatest(size.cast("long"), lit(0)).alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    order_by = [col("source").asc_nulls_last()]
    sources = number_rows(
        sizes.select("source").distinct(), "place", order_by, start=0
    ).rows
    weight = get(lit(list(cycle)), (col("place") % len(cycle)).cast("int"))
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Plan which documents in ``sizes`` to sample, how many times and in what order.

    ``budget`` defaults to the total corpus size and is allocated to sources by ``weight``. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources. Each source cycles through its documents in a seeded order until it reaches its
    target. A document's virtual finish time is its inclusive cumulative size in the queue divided by
    the target. The queues are merged by finish time and truncated at the budget. Every prefix of the
    mix therefore has the target proportions, and every source ends within one document of its target.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Documents of size 0 are never sampled. Rows with the
    same id, source and text are sampled together as one document. Ties in finish time are broken by
    key, so the result is deterministic regardless of partitioning. Empty input produces an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1.")
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    targets = _compute_targets(sizes, weights, budget, max_epochs)

    sort_hash = xxhash64(lit(seed), "key")
    shuffled = (
        sizes.filter(col("size") > 0)
        .groupBy("queue", "key")
        .agg(F.sum("size").alias("size"))
        .withColumns(
            {"ticket": sort_hash, "stripe": shiftright(sort_hash, 64 - _STRIPE_BITS)}
        )
    )
    start_offset = col("epoch") * col("source_size") + col("before")
    queued = (
        _with_cumulative_size(shuffled, ["ticket", "key"], targets)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(start_offset < col("target"))
        .withColumn("finish_time", try_divide(start_offset + col("size"), "target"))
        .select("key", "size", "epoch", "finish_time")
    )
    return MixPlan(
        targets,
        _interleave_queues(queued).filter(col("position") + col("size") <= budget),
    )


def apply_mix(docs: DataFrame, plan: MixPlan, ordered: bool = True) -> DataFrame:
    """Return the rows of ``docs`` in mix order, once per time sampled and with all their columns.

    Use ``ordered=False`` when writing to a table; ``with_mix_position`` can reorder the rows later.
    """
    sampled, position_col = join_by_document_key(
        docs, _collect_positions(plan.schedule), "inner", document_key("source")
    )
    exploded = sampled.withColumn(position_col, explode(col(position_col)["at"]))
    return (exploded.orderBy(position_col) if ordered else exploded).drop(position_col)


def with_mix_position(
    mixed: DataFrame, output_col: str, size: Column | None = None, seed: int = 42
) -> DataFrame:
    """Add ``output_col`` to an unordered mix: the total size of the preceding rows in mix order.

    The queues are reconstructed from the rows: each copy of a document is one epoch, and a source's
    total size is its target. Given the mix's ``seed`` and ``size``, every prefix again has the same
    proportions as the whole. Null or empty texts have size 1, which keeps positions unique.
    All rows and other columns are preserved, and the result does not depend on partitioning.
    """
    sort_hash = xxhash64(lit(seed), "key")
    samples = materialize(
        compute_document_sizes(mixed, size)
        .groupBy("queue", "key")
        .agg(count("*").alias("copies"), greatest(F.max("size"), lit(1)).alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), col("copies") - 1)))
    )
    stripe = shiftleft("epoch", _STRIPE_BITS) + shiftright(sort_hash, 64 - _STRIPE_BITS)
    striped = samples.withColumns({"ticket": sort_hash, "stripe": stripe})
    targets = samples.groupBy("queue").agg(F.sum("size").alias("target"))
    finish_time = ((col("before") + col("size")) / col("target")).alias("finish_time")
    queued = _with_cumulative_size(striped, ["ticket", "key"], targets)
    positions = _collect_positions(
        _interleave_queues(queued.select("key", "size", "epoch", finish_time))
    )

    key_col = unique_column_name(mixed, "key")
    positions_col = unique_column_name(mixed, "places")
    joined = mixed.withColumn(key_col, document_key("source")).join(
        positions.toDF(key_col, positions_col), key_col
    )
    copy_number = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    return joined.withColumn(output_col, get(positions_col, copy_number - 1)).drop(
        key_col, positions_col
    )


def _interleave_queues(queued: DataFrame) -> DataFrame:
    """Merge all queues by finish time and add each row's ``position``."""
    # Materialize the sorted rows so that a task retry cannot change the range partition boundaries.
    order_by = ["finish_time", "key", "epoch"]
    merged = materialize(
        queued.orderBy(*order_by).withColumn("stripe", spark_partition_id())
    )
    cumulative = _with_cumulative_size(merged, order_by)
    return cumulative.select(*queued.columns, col("before").alias("position"))


def _collect_positions(schedule: DataFrame) -> DataFrame:
    sorted_positions = sort_array(collect_list("position"))
    return materialize(schedule.groupBy("key").agg(sorted_positions.alias("at")))


def _queue_key() -> Column:
    """Return a source's queue key, which is non-null even when the source is null."""
    return to_json(array("source"))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    # Use decimals so that sums do not depend on the order of addition.
    decimal_weight = col("weight").cast("decimal(28,14)")
    weights_by_queue = weights.filter(decimal_weight > 0).groupBy(
        _queue_key().alias("queue")
    )
    sources = materialize(
        sizes.groupBy("source", "queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_queue.agg(F.sum(decimal_weight).alias("weight")), "queue", "left"
        )
    )
    size_cap = col("source_size") * max_epochs

    def allocate(level: float) -> Column:
        return coalesce(col("weight").cast("double") * level, lit(0.0))

    # Water-filling: raise the level (size per unit of weight) until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = size_cap <= allocate(level)
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, size_cap)), F.sum(when(~is_capped, decimal_weight))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(size_cap.cast("double"), allocate(level))
            return sources.select(
                "source", "queue", "source_size", target.alias("target")
            )
        level = next_level


def _with_cumulative_size(
    df: DataFrame, order_by: Sequence[str], queues: DataFrame | None = None
) -> DataFrame:
    """Add ``before``, the total size of all preceding rows, sorted by ``stripe`` and ``order_by``.

    If ``queues`` is given, the sum is computed per queue and the queue's columns are joined in.
    Each window partition holds either a single stripe or one row per stripe.
    """
    group_cols = [] if queues is None else ["queue"]
    stripe_window = Window.partitionBy(*group_cols).orderBy("stripe")
    row_window = Window.partitionBy(*group_cols, "stripe").orderBy(*order_by)
    stripe_offsets = (
        df.groupBy(*group_cols, "stripe")
        .agg(F.sum("size").alias("total"))
        .select(
            *group_cols,
            "stripe",
            (F.sum("total").over(stripe_window) - col("total")).alias("before"),
        )
    )
    if queues is not None:
        stripe_offsets = stripe_offsets.join(queues, "queue")
    row_offset = col("before") + F.sum("size").over(row_window) - col("size")
    return df.join(stripe_offsets, [*group_cols, "stripe"]).withColumn(
        "before", row_offset
    )
