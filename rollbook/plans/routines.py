"""Stored routines: persistent SQL functions that read the latest published value table.

All files are stored under a single ``home`` directory:

``mytable/state=<name>``
    One partition per published snapshot of the value table.
``commits/<number>.json``
    Points to the current snapshot. It is written last, so publishing is atomic for readers.
``routines/<number>.sql``
    The DDL executed on install to register the routines in Spark's catalog. A cluster with an
    in-memory catalog can recreate them from the latest file: ``spark-sql -i <file>``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.text import quote_identifier, quote_string
from rollbook.operators.sql_functions import PAY_ROUTINE, value_routines
from rollbook.sources import files
from rollbook.sources.catalog import Catalog, Source, scan_table
from rollbook.sources.runs import write_table
from rollbook.tables import EXPORT_NAME, VALUES

DEFAULT_SCHEMA = "rollbook"

_END_OF_STATEMENT = ";\n\n"


def publish_values(spark: SparkSession, source: Source, home: str) -> DataFrame:
    """Publish the source's value table as the current snapshot in ``home`` and return it.

    Subsequent routine calls read the new rows without a reinstall, even in existing sessions.
    In-flight queries continue to read the snapshot they started with.
    """
    snapshot_id = f"s{uuid.uuid4().hex}"
    path = f"{home}/{VALUES.name}/state={snapshot_id}"
    write_table(Catalog(spark, source).read(VALUES), path, key=VALUES.key)
    version = _latest_file_number(spark, f"{home}/commits", ".json") + 1
    commit = json.dumps({"number": version, "state": snapshot_id})
    files.publish_text(spark, f"{home}/commits/{version:09d}.json", commit)
    return scan_table(spark, VALUES, path)


def install_routines(
    spark: SparkSession,
    source: Source,
    home: str,
    schema: str = DEFAULT_SCHEMA,
    export_name: str = EXPORT_NAME,
) -> DataFrame:
    """Create or replace the SQL routines in ``schema`` and list them.

    Installs ``value_parity()``, ``value_insert_statement(id)`` (which generates INSERTs into
    ``export_name``), ``annual_compensation(salary, percent)`` and the view ``mytable``. The
    source's value table is published only if ``home`` has no snapshot yet.
    """
    home, schema = files.qualify_path(spark, home), quote_identifier(schema)
    if not _latest_file_number(spark, f"{home}/commits", ".json"):
        publish_values(spark, source, home)
    view = f"{schema}.{VALUES.name}"
    routines = [PAY_ROUTINE, *value_routines(view, export_name)]
    statements = [
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote_string(f'{home}/schema')}",
        f"CREATE OR REPLACE VIEW {view} AS {_current_values_sql(home)}",
        *(routine.definition(schema) for routine in routines),
    ]
    for statement in statements:
        spark.sql(statement)
    version = _latest_file_number(spark, f"{home}/routines", ".sql") + 1
    script = "".join(statement + _END_OF_STATEMENT for statement in statements)
    files.publish_text(spark, f"{home}/routines/{version:09d}.sql", script)
    return spark.sql(f"SHOW USER FUNCTIONS IN {schema}")


def read_installed_statements(spark: SparkSession, home: str) -> list[str]:
    """Return the DDL statements that recreate the routines last installed in ``home``."""
    version = _latest_file_number(spark, f"{home}/routines", ".sql")
    if not version:
        raise FileNotFoundError(f"No routines are installed in {home}.")
    return files.read_text(spark, f"{home}/routines/{version:09d}.sql").split(
        _END_OF_STATEMENT
    )[:-1]


def _current_values_sql(home: str) -> str:
    """Build the query for the current snapshot of the value table.

    Spark re-lists the paths referenced by a view on every query, starting with the commits.
    """
    return f"""WITH commits AS (SELECT * FROM json.{quote_identifier(f"{home}/commits/*.json")})
SELECT {", ".join(VALUES.columns)} FROM parquet.{quote_identifier(f"{home}/{VALUES.name}")}
WHERE state = (SELECT max_by(state, number) FROM commits)"""


def _latest_file_number(spark: SparkSession, folder: str, suffix: str) -> int:
    names = [name for name in files.list_names(spark, folder) if name.endswith(suffix)]
    return int(names[-1].removesuffix(suffix)) if names else 0
