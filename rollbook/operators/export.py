"""Export rows and changes as SQL statements that another database can run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, when
from pyspark.sql.types import StructType

from rollbook.functions.text import fill_template, sql_literal
from rollbook.operators.changes import DELETE, INSERT, UPDATE, is_action
from rollbook.operators.selection import lookup_by_key

# Error message exported for a key that is missing from the table.
NOT_FOUND_TEMPLATE = "Error: ID {id} not found in {table}."


def insert_statement(table_name: str, schema: StructType, **values: Column) -> Column:
    """Build a row's INSERT statement. Fields not in ``values`` use the column of the same name."""
    literals = [
        sql_literal(values.get(field.name, col(field.name)), field.dataType)
        for field in schema
    ]
    return fill_template(
        "INSERT INTO {table} ({columns}) VALUES ({values});",
        table=lit(table_name),
        columns=lit(", ".join(schema.names)),
        values=concat_ws(", ", *literals),
    )


def not_found_message(table_name: str, key: Column) -> Column:
    """Build the error message that replaces the statement for a missing row."""
    return fill_template(NOT_FOUND_TEMPLATE, id=key, table=lit(table_name))


def export_insert_statements(
    table: DataFrame, table_name: str, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return an INSERT ``statement`` for each row.

    If ``keys`` is given, return one result for each of its rows instead. ``found`` indicates
    whether ``statement`` holds an INSERT or a not-found message.
    """
    statement = insert_statement(table_name, table.schema)
    if keys is None:
        return table.select(key, statement.alias("statement"))
    statement_or_error = when(col("found"), statement).otherwise(
        not_found_message(table_name, col(key))
    )
    return lookup_by_key(table, keys, key).select(
        *keys.columns, "found", statement_or_error.alias("statement")
    )


def change_statement(table_name: str, schema: StructType, key: str) -> Column:
    """Build the SQL that replays a change on a table with ``schema``; null for non-write actions."""
    payload_cols = [name for name in schema.names if name != key]
    values = {**{name: col("after")[name] for name in payload_cols}, key: col("new_id")}

    def format_equality(name: str, value: Column) -> Column:
        return concat(lit(f"{name} = "), sql_literal(value, schema[name].dataType))

    template_args = {
        "table": lit(table_name),
        "assignments": concat_ws(
            ", ", *[format_equality(*item) for item in values.items()]
        ),
        "match": format_equality(key, col("old_id")),
    }
    update_sql = fill_template(
        "UPDATE {table} SET {assignments} WHERE {match};", **template_args
    )
    delete_sql = fill_template("DELETE FROM {table} WHERE {match};", **template_args)
    return (
        when(is_action(INSERT), insert_statement(table_name, schema, **values))
        .when(is_action(UPDATE), update_sql)
        .when(is_action(DELETE), delete_sql)
    )
