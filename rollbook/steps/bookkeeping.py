"""Maintain id sequences and per-group student counts, and list the stored rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit

from rollbook.operators.changes import table_to_patch
from rollbook.operators.counters import adjust_child_counts, recount_children
from rollbook.operators.grouping import union_by_name
from rollbook.sources.catalog import Catalog
from rollbook.sources.runs import Run
from rollbook.spec import TableSpec
from rollbook.tables import GROUPS, KEYED_TABLES, SEQUENCES, STUDENTS


def get_keyed_tables(catalog: Catalog) -> list[TableSpec]:
    """Return the specs of the keyed tables (students, groups, values) present in the catalog."""
    return [spec for spec in KEYED_TABLES if catalog.find(spec.name)]


def union_keyed_tables(catalog: Catalog) -> DataFrame:
    """Union the keyed tables, adding ``table_name`` and filling missing columns with nulls."""
    tables = {spec.name: catalog.read_or_empty(spec) for spec in KEYED_TABLES}
    return union_by_name(
        *[df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()]
    )


def read_sequences(catalog: Catalog) -> dict[str, int]:
    """Return the next value of each sequence, defaulting to 1 if it was never saved."""
    agg_exprs = [
        coalesce(F.max(name), lit(1)).alias(name) for name in SEQUENCES.columns
    ]
    # The table has a single row, so coalesce to avoid a shuffle and the extra job it would cost.
    return catalog.read_or_empty(SEQUENCES).coalesce(1).agg(*agg_exprs).first().asDict()


def get_next_ids(run: Run) -> dict[str, int]:
    """Return a run's starting sequence values. Streams read the table only in the first batch."""
    return dict(run.notes.get("sequences") or read_sequences(run.base))


def save_sequences(run: Run, next_ids: Mapping[str, int]) -> None:
    """Save the next value of each sequence."""
    run.notes["sequences"] = dict(next_ids)
    cols = [
        lit(next_ids[name]).cast(dtype).alias(name)
        for name, dtype in SEQUENCES.columns.items()
    ]
    run.replace(SEQUENCES, run.spark.range(0, 1, numPartitions=1).select(*cols))


def adjust_counters(
    run: Run, students: DataFrame, from_col: str | None, to_col: str
) -> None:
    """Decrement the count of each student's ``from_col`` group and increment its ``to_col`` one."""
    moves = students.select(
        (col(from_col) if from_col else lit(None).cast("bigint")).alias("left"),
        col(to_col).alias("joined"),
    )
    existing_df = run.look_up(
        GROUPS, moves.select(explode(array("left", "joined")).alias("id"))
    )
    groups = adjust_child_counts(existing_df, moves, "id", "c_val", "left", "joined")
    if run.incremental:
        run.merge(
            GROUPS, table_to_patch(groups.filter(col("change") != 0).drop("change"))
        )
    else:
        run.replace(GROUPS, groups.drop("change"))


def replace_students_and_recount(run: Run, students: DataFrame) -> None:
    """Replace the students table and recompute group counts if the source has a groups table."""
    run.replace(STUDENTS, students)
    if run.base.find(GROUPS.name):
        saved_df = run.written(STUDENTS.name)
        run.replace(
            GROUPS,
            recount_children(run.read(GROUPS), saved_df, "id", "group_id", "c_val"),
        )
