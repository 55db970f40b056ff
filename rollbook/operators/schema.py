"""Conform incoming rows to a table's schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rollbook.spec import TableSpec


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill omitted columns with their default values, preserving explicit nulls.

    A column is omitted for all rows if it is missing from the DataFrame, and for individual rows
    where the boolean column ``<name>_given`` is false.
    """
    filled_columns = {}
    for name, value in defaults.items():
        if name not in df.columns:
            filled_columns[name] = lit(value)
        elif f"{name}_given" in df.columns:
            filled_columns[name] = when(col(f"{name}_given"), col(name)).otherwise(
                value
            )
    return df.withColumns(filled_columns)


def conform_schema(
    df: DataFrame, spec: TableSpec, keep_others: bool = False
) -> DataFrame:
    """Select the table's columns in their declared order and types, filling missing ones with null.

    With ``keep_others``, columns outside the table's schema come first, unchanged.
    """
    input_columns = df.columns
    extra_columns = [
        name for name in input_columns if keep_others and name not in spec.columns
    ]
    declared_columns = [
        (col(name) if name in input_columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in spec.columns.items()
    ]
    return df.select(*extra_columns, *declared_columns)
