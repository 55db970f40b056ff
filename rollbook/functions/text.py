"""String formatting for numbers, messages and SQL literals."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    rtrim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    TimestampNTZType,
)


def strip_trailing_zeros(number: Column) -> Column:
    """Format a number without trailing fractional zeros, e.g. 40, 0.5, -0.25."""
    text = number.cast("string")
    trimmed = rtrim(rtrim(text, lit("0")), lit("."))
    return when(text.contains("."), trimmed).otherwise(text)


def fill_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name.

    Nulls render as empty strings.
    """
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if name:
            parts.append(values.get(name, col(name)).cast("string"))
    return concat_ws("", *parts)


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Format a value as a standard SQL literal, where only single quotes need escaping."""
    quoted = concat(
        lit("'"), replace(value.cast("string"), lit("'"), lit("''")), lit("'")
    )
    if isinstance(data_type, DecimalType):
        literal = strip_trailing_zeros(value)
    elif isinstance(data_type, (NumericType, BooleanType)):
        literal = value.cast("string")
    elif isinstance(data_type, StringType):
        literal = quoted
    elif isinstance(data_type, DateType):
        literal = concat(lit("DATE "), quoted)
    elif isinstance(data_type, TimestampNTZType):
        literal = concat(lit("TIMESTAMP "), quoted)
    else:
        raise TypeError(f"{data_type.simpleString()} has no portable SQL literal")
    return coalesce(literal, lit("NULL"))


def quote_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, using backslash escapes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote a name or path as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_null_or_empty(value: Column) -> Column:
    """Return whether a value is null or an empty string. Whitespace does not count as empty."""
    return value.isNull() | (value.cast("string") == "")
