"""Export student changes as a SQL script."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

from rollbook.operators.export import change_statement
from rollbook.operators.numbering import number_rows
from rollbook.sources.catalog import scan_table
from rollbook.sources.runs import Run
from rollbook.steps.reports import SCRIPT_STEPS
from rollbook.tables import STUDENTS


def export_script(
    run: Run,
    changes: DataFrame,
    order_by: Sequence[str | Column],
    *report_columns: str | Column,
) -> None:
    """Export student changes as SQL statements, sorted by ``order_by`` and numbered by ``step``.

    The script and report share one sort. It is persisted because a written table would not be read
    back in order. The sort key is unique, so a lost partition is recomputed deterministically.
    """
    statement = change_statement(
        STUDENTS.name, scan_table(run.spark, STUDENTS).schema, "id"
    )
    ordered = changes.orderBy(*order_by).select(
        *report_columns, statement.alias("statement")
    )
    ordered.persist(StorageLevel.DISK_ONLY)
    try:
        steps, _ = number_rows(ordered, "step", order=())
        run.report(SCRIPT_STEPS, steps.select("step", *ordered.columns))
        run.export("script", ordered.select("statement"))
        run.completed("script")
    finally:
        ordered.unpersist()
