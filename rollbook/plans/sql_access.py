"""Spark SQL access to the registry through temporary views and SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.operators.sql_functions import (
    register_pay_function,
    register_restore_function,
    register_value_functions,
)
from rollbook.plans.moments import LATER_RESTORE_POINT
from rollbook.sources.catalog import DAY_COLUMN, Catalog, Source
from rollbook.spec import TableSpec
from rollbook.steps.feeds import log_to_changes
from rollbook.tables import EXPORT_NAME, GROUPS, LOG, PAY_INPUTS, STORED_TABLES, VALUES

_CALL_EVERY_FUNCTION = """
SELECT 'parity' AS routine, CAST(NULL AS BIGINT) AS id, value_parity() AS result,
       CAST(NULL AS DECIMAL(30, 6)) AS amount
UNION ALL
SELECT 'statement', id, value_insert_statement(id), NULL FROM mytable
UNION ALL
SELECT 'compensation', employee_id, NULL, annual_compensation(monthly_salary, bonus_percent)
FROM pay_inputs
"""

_STUDENTS_WITH_GROUPS_AS_OF = """
SELECT past.id, past.name, past.group_id, study_groups.name AS group_name
FROM students_as_of(:moment) AS past
LEFT JOIN study_groups ON study_groups.id = past.group_id
"""


def register_sql_functions(
    spark: SparkSession, source: Source, *specs: TableSpec
) -> None:
    """Register tables as temporary views, along with their associated SQL functions.

    ``specs`` defaults to every stored table in the source. ``annual_compensation(salary, percent)``
    is always registered. The value table adds ``value_parity()`` and
    ``value_insert_statement(id)``, and the log adds ``students_as_of(text)``.
    """
    catalog = Catalog(spark, source)
    register_pay_function(spark)
    for spec in specs or [spec for spec in STORED_TABLES if catalog.find(spec.name)]:
        df = catalog.read(spec)
        df.createOrReplaceTempView(spec.name)
        if spec is VALUES:
            register_value_functions(df, EXPORT_NAME)
        elif spec is LOG:
            changes = log_to_changes(catalog.read_with_day(LOG), day=col(DAY_COLUMN))
            register_restore_function(changes, "students_as_of")


def call_sql_functions(spark: SparkSession, source: Source) -> DataFrame:
    """Run the parity check once, the INSERT export per value and the pay formula per pay input."""
    register_sql_functions(spark, source, VALUES, PAY_INPUTS)
    return spark.sql(_CALL_EVERY_FUNCTION)


def call_sql_restore(
    spark: SparkSession, source: Source, moment: str = LATER_RESTORE_POINT
) -> DataFrame:
    """Query the students as of a day-first timestamp string, with their current group names."""
    register_sql_functions(spark, source, LOG, GROUPS)
    return spark.sql(_STUDENTS_WITH_GROUPS_AS_OF, args={"moment": moment})
