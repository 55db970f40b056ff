"""Jobs that import and export the keyed tables as SQL scripts, for seed data and dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import StructType

from rollbook.operators.export import insert_statement
from rollbook.operators.grouping import union_by_name
from rollbook.operators.inserts import parse_inserts, with_typed_row
from rollbook.scratch import materialize
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run, commit_once
from rollbook.sources.scripts import read_statements
from rollbook.spec import TableSpec
from rollbook.steps.bookkeeping import union_keyed_tables
from rollbook.steps.reports import QUARANTINE
from rollbook.tables import KEYED_TABLES, SCRIPT_NAMES


def _to_script_name(name: str) -> str:
    return SCRIPT_NAMES.get(name, name)


def _insert_statement(spec: TableSpec) -> Column:
    """Build each row's INSERT, omitting columns with defaults if all hold their default value."""

    def build_insert(columns: list[str]) -> Column:
        schema = ", ".join(
            f"{_to_script_name(name)} {spec.columns[name]}" for name in columns
        )
        values = {_to_script_name(name): col(name) for name in columns}
        return insert_statement(
            _to_script_name(spec.name), StructType.fromDDL(schema), **values
        )

    matches_defaults = lit(True)
    for name, default in spec.defaults.items():
        matches_defaults &= col(name) == default
    short_insert = build_insert(
        [name for name in spec.columns if name not in spec.defaults]
    )
    return (
        when(matches_defaults, short_insert)
        .otherwise(build_insert(list(spec.columns)))
        .alias("statement")
    )


def export_registry_script(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export students, groups and values as text to the ``script`` directory, one INSERT per row.

    The output round-trips losslessly through ``import_insert_script``. Returns the statements.
    """
    catalog = Catalog(spark, source)
    dumps = [
        catalog.read_or_empty(spec).select(
            lit(spec.name).alias("table_name"), "id", _insert_statement(spec)
        )
        for spec in KEYED_TABLES
    ]
    statements = union_by_name(*dumps)

    def run_job(run: Run) -> None:
        run.export("script", statements.select("statement"))

    commit_once(spark, source, target, "export_registry_script", run_job)
    return statements


def import_insert_script(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load students, groups and values from directories of UTF-8 scripts of single-row INSERTs.

    Keywords and identifiers are case-insensitive; comments and blank lines are skipped. Insert
    rules are not enforced, so an omitted id stays null. Unsupported and malformed statements go to
    ``quarantine`` with their file, text and reason. Returns the loaded rows with ``table_name``.
    """
    specs = {
        name.lower(): spec
        for spec in KEYED_TABLES
        for name in (spec.name, _to_script_name(spec.name))
    }

    def targets_table(spec: TableSpec) -> Column:
        return col("table").isin([name for name in specs if specs[name] is spec])

    def run_job(run: Run) -> None:
        unknown_table_status = when(~col("table").isin(*specs), "unknown_table")
        inserts = parse_inserts(read_statements(spark, run.base.folders))
        inserts = inserts.withColumn("status", coalesce("status", unknown_table_status))
        is_valid = isnull("status")
        for spec in KEYED_TABLES:
            inserts = with_typed_row(
                inserts, spec, targets_table(spec)
            ).withColumnRenamed("row", spec.name)
        # Parse once for both the tables and the quarantine. Only rejected statements keep their text.
        quarantine_columns = {
            name: when(~is_valid, col(name)) for name in ("file", "statement")
        }
        parsed = materialize(
            inserts.withColumns(quarantine_columns).drop("columns", "literals")
        )
        for spec in KEYED_TABLES:
            run.replace(
                spec,
                parsed.filter(targets_table(spec) & is_valid).select(f"{spec.name}.*"),
            )
        run.report(
            QUARANTINE, parsed.filter(~is_valid).select("file", "statement", "status")
        )

    return union_keyed_tables(
        commit_once(spark, source, target, "import_insert_script", run_job)
    )
