"""Jobs that maintain the id sequences, which explicitly assigned ids do not advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from rollbook.operators.grouping import union_by_name
from rollbook.operators.keys import find_used_id_ranges
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run, commit_once
from rollbook.steps.bookkeeping import read_sequences
from rollbook.steps.reports import OUTCOMES
from rollbook.tables import GROUPS, LOG, SEQUENCES, STUDENTS, VALUES

_SPECS_WITH_SEQUENCES = (STUDENTS, GROUPS, VALUES)


def sequence_clash_report(spark: SparkSession, source: Source) -> DataFrame:
    """List the ranges of explicitly assigned ids that each sequence will collide with.

    ``free_before`` is the number of unused ids the sequence can generate before reaching the range.
    """
    catalog = Catalog(spark, source)
    sequences = read_sequences(catalog)
    id_dfs = [
        catalog.read(spec).select(
            lit(spec.name).alias("table_name"),
            "id",
            lit(sequences[spec.sequence]).cast("bigint").alias("next"),
        )
        for spec in _SPECS_WITH_SEQUENCES
    ]
    return find_used_id_ranges(union_by_name(*id_dfs), "table_name", "id", "next")


def advance_sequences(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Advance each sequence past the highest stored or logged id to prevent collisions.

    Logged ids are included because a restore can reinsert them. Sequences never decrease. Returns
    each table's ``old_next`` and ``new_next``.
    """

    def run_job(run: Run) -> None:
        sequences = read_sequences(run.base)
        old_next = {
            name: lit(value).cast("bigint") for name, value in sequences.items()
        }
        logged_ids = run.base.read_or_empty(LOG).select(
            greatest("old_student_id", "new_student_id").alias(STUDENTS.sequence),
            col("group_id").alias(GROUPS.sequence),
        )
        stored_ids = [
            run.read(spec).select(col("id").alias(spec.sequence))
            for spec in _SPECS_WITH_SEQUENCES
        ]
        new_next = [
            greatest(F.max(name) + 1, old_next[name]).alias(name)
            for name in SEQUENCES.columns
        ]
        run.replace(SEQUENCES, union_by_name(logged_ids, *stored_ids).agg(*new_next))
        sequence_updates = [
            struct(
                lit(spec.name).alias("table_name"),
                old_next[spec.sequence].alias("old_next"),
                col(spec.sequence).alias("new_next"),
            )
            for spec in _SPECS_WITH_SEQUENCES
        ]
        run.report(
            OUTCOMES,
            run.written(SEQUENCES.name).select(inline(array(*sequence_updates))),
        )

    return commit_once(spark, source, target, "advance_sequences", run_job).report(
        OUTCOMES
    )
