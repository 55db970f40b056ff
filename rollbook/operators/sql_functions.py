"""Register the library's routines as named Spark SQL functions.

They are SQL UDFs, which Spark inlines and optimizes like a view. Per-row calls are rewritten as
joins, and no Python code runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.numbers import COMPENSATION_TYPE, MONTHS_PER_YEAR
from rollbook.functions.text import quote_string
from rollbook.functions.times import DAY_FIRST_AS_ISO, DAY_FIRST_PATTERN
from rollbook.operators.changes import to_key_events
from rollbook.operators.export import NOT_FOUND_TEMPLATE


class Routine(NamedTuple):
    """A SQL function definition."""

    signature: str
    returns: str
    body: str

    def definition(self, schema: str | None = None) -> str:
        """Return the DDL for a persistent function in ``schema``, or a temporary one if omitted."""
        prefix = f"FUNCTION {schema}." if schema else "TEMPORARY FUNCTION "
        create_clause = f"CREATE OR REPLACE {prefix}{self.signature}"
        return f"{create_clause}\nRETURNS {self.returns}\nRETURN {self.body}"


PAY_ROUTINE = Routine(
    "annual_compensation(salary DECIMAL(18, 2), bonus_percent DECIMAL(7, 2))",
    COMPENSATION_TYPE,
    f"""if(salary > 0 AND bonus_percent >= 0 AND bonus_percent <= 100,
          (100 + bonus_percent) * salary * {MONTHS_PER_YEAR / 100}, NULL)""",
)


def value_routines(view: str, table_name: str) -> list[Routine]:
    """``value_parity()`` and ``value_insert_statement(id)`` over a view of ``(id, val)``."""
    bigint_sql = "try_cast(val AS BIGINT)"
    parity_body = f"""SELECT CASE sign(count_if(even) - count_if(NOT even))
              WHEN 1 THEN 'TRUE' WHEN -1 THEN 'FALSE' ELSE 'EQUAL' END
       FROM (SELECT coalesce({bigint_sql} = val AND {bigint_sql} % 2 = 0, val % 2 = 0) AS even FROM {view})"""

    # Look up the numbers before formatting them to avoid sorting or shuffling strings.
    trimmed_sql = "trim(TRAILING '.' FROM trim(TRAILING '0' FROM string(max(val))))"
    literal_sql = f"coalesce(if(contains(string(max(val)), '.'), {trimmed_sql}, string(max(val))), 'NULL')"
    insert_prefix = quote_string(f"INSERT INTO {table_name} (id, val) VALUES (")
    insert_sql = f"concat({insert_prefix}, max(id), ', ', {literal_sql}, ');')"
    not_found_format = quote_string(
        NOT_FOUND_TEMPLATE.format(id="%s", table=table_name.replace("%", "%%"))
    )
    insert_body = f"""coalesce((SELECT {insert_sql} FROM {view} WHERE id = wanted),
                format_string({not_found_format}, coalesce(string(wanted), '')))"""
    return [
        Routine("value_parity()", "STRING", parity_body),
        Routine("value_insert_statement(wanted BIGINT)", "STRING", insert_body),
    ]


def _register_routine(spark: SparkSession, *routine_fields: str) -> None:
    spark.sql(Routine(*routine_fields).definition())


def register_pay_function(spark: SparkSession) -> None:
    """Register ``annual_compensation(salary, bonus_percent)``."""
    _register_routine(spark, *PAY_ROUTINE)


def register_value_functions(values: DataFrame, table_name: str) -> None:
    """Define ``value_parity()`` and ``value_insert_statement(id)`` over ``values (id, val)``."""
    values.createOrReplaceTempView("rollbook_values")
    for routine in value_routines("rollbook_values", table_name):
        _register_routine(values.sparkSession, *routine)


def register_restore_function(changes: DataFrame, name: str) -> None:
    """Register the table function ``<name>(day_first_text)``, which returns a point-in-time snapshot.

    ``changes`` must include its ``day`` partition column, which is used to prune later days.
    Also registers ``day_first_time(text)``, which fails the query if the text cannot be parsed.
    """
    spark = changes.sparkSession
    _register_routine(
        spark,
        "day_first_time(given STRING)",
        "TIMESTAMP_NTZ",
        rf"""coalesce(
            if(given RLIKE r'\A{DAY_FIRST_PATTERN}\z',
               try_cast(regexp_replace(given, '{DAY_FIRST_PATTERN}', '{DAY_FIRST_AS_ISO}')
                        AS TIMESTAMP_NTZ),
               NULL),
            raise_error(format_string('Cannot read "%s" as a day-first time.', given)))""",
    )
    to_key_events(changes, "day").createOrReplaceTempView(f"rollbook_{name}_events")
    _register_routine(
        spark,
        f"{name}(moment STRING)",
        "TABLE",
        f"""SELECT id, latest.row.*
            FROM (SELECT id, max(struct(`at`, seq, `row`)) AS latest
                  FROM rollbook_{name}_events
                  WHERE `at` <= day_first_time(moment)
                    AND (day IS NULL OR day <= date(day_first_time(moment)))
                  GROUP BY id)
            WHERE latest.row IS NOT NULL""",
    )
