"""Parse single-row INSERT statements into typed rows (the inverse of ``export``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    btrim,
    coalesce,
    col,
    get,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from rollbook.spec import TableSpec

# Possessive quantifiers avoid backtracking and deep recursion on long input.
_STRING_LITERAL = r"(?:'[^']*+')++"
_LITERAL = rf"{_STRING_LITERAL}|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)|(?i:NULL)"
_COMMENT = r"--[^\n]*+|/\*.*?\*/"
_STRING_OR_COMMENT = rf"(?s)({_STRING_LITERAL})|{_COMMENT}"
_BLANK = rf"(?s)\A(?:[\s;]++|{_COMMENT})*+\z"
_INSERT_KEYWORD = r"(?i)\A\s*+INSERT\b"
_INSERT_PREFIX = (
    _INSERT_KEYWORD + r"\s++INTO\s++(\w++)\s*+(\([\w\s,]*+\))?\s*+VALUES\s*+\("
)
_INSERT_STATEMENT = (
    _INSERT_PREFIX
    + rf"(\s*+(?:{_LITERAL})(?:\s*+,\s*+(?:{_LITERAL}))*+)\s*+\)\s*+;?\s*+\z"
)


def parse_inserts(statements: DataFrame) -> DataFrame:
    """Parse the statements from ``sources.scripts``, skipping comment-only statements.

    Returns ``file``, ``statement``, the lowercase ``table`` and ``columns`` (null if there is no
    column list), and ``literals``. Statements that cannot be parsed have a ``status`` of
    'too_long', 'bad_encoding', 'not_an_insert' or 'malformed'.
    """
    raw_text = col("text").cast("string")
    code = col("code")
    cleaned_df = statements.select(
        "file",
        make_valid_utf8(raw_text).alias("statement"),
        when(col("too_long"), "too_long").when(
            ~is_valid_utf8(raw_text), "bad_encoding"
        ),
    ).toDF("file", "statement", "status")
    cleaned_df = cleaned_df.filter(~col("statement").rlike(_BLANK))
    cleaned_df = cleaned_df.withColumn(
        "code", regexp_replace("statement", _STRING_OR_COMMENT, "$1 ")
    )
    parsed_df = cleaned_df.withColumns(
        {
            "table": lower(regexp_extract(code, _INSERT_PREFIX, 1)),
            "listed": lower(regexp_extract(code, _INSERT_PREFIX, 2)),
            "values": regexp_extract(code, _INSERT_STATEMENT, 3),
        }
    )
    parse_error = when(code.rlike(_INSERT_KEYWORD), "malformed").otherwise(
        "not_an_insert"
    )
    column_list = col("listed")
    return parsed_df.select(
        "file",
        btrim("statement", lit(" \t\r\n")).alias("statement"),
        "table",
        when(column_list != "", regexp_extract_all(column_list, lit(r"\w+"), 0)).alias(
            "columns"
        ),
        regexp_extract_all("values", lit(_LITERAL), 0).alias("literals"),
        coalesce("status", when(col("values") == "", parse_error)).alias("status"),
    )


def with_typed_row(
    inserts: DataFrame, spec: TableSpec, where: Column | bool = True
) -> DataFrame:
    """Add a typed ``row`` struct to each parsed insert, mapping values by its column list.

    Without a column list, values follow the table's column order. Omitted columns get their default
    or null. ``status`` is set to 'bad_columns' for unknown or duplicate columns or a value count
    mismatch, and to 'bad_value' for a value that cannot be cast losslessly. No other constraints
    are checked. Inserts that do not match ``where`` get a null row and keep their status, so
    several tables can be processed in one pass.
    """
    is_selected = lit(where)
    table_columns = lit([name.lower() for name in spec.columns])
    columns = coalesce("columns", table_columns)
    counts = [size(array_intersect(columns, table_columns)), size("literals")]
    has_valid_columns = (counts[0] == size(columns)) & (counts[1] == size(columns))

    def get_value_or_default(name: str) -> Column:
        position = array_position(columns, name.lower()).cast("int")
        default = lit(spec.defaults.get(name)).cast("string")
        return (
            when(position > 0, get("contents", position - 1))
            .otherwise(default)
            .alias(name)
        )

    schema = StructType.fromDDL(spec.schema)
    raw_values = col("texts")
    typed_values = [
        _cast_exact(raw_values[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    cast_failures = [
        raw_values[name].isNotNull() & col("row")[name].isNull()
        for name in spec.columns
    ]
    status = when(~has_valid_columns, "bad_columns").when(
        array_contains(array(*cast_failures), True), "bad_value"
    )
    return (
        inserts.withColumn(
            "contents", when(is_selected, transform("literals", _parse_literal))
        )
        .withColumn(
            "texts", when(is_selected, struct(*map(get_value_or_default, spec.columns)))
        )
        .withColumn("row", when(is_selected, struct(*typed_values)))
        .withColumn("status", coalesce("status", when(is_selected, status)))
        .drop("contents", "texts")
    )


def _parse_literal(literal: Column) -> Column:
    unquoted = substring(literal, 2, length(literal) - 2)
    unescaped = replace(unquoted, lit("''"), lit("'"))
    return when(literal.startswith("'"), unescaped).when(
        upper(literal) != "NULL", literal
    )


def _cast_exact(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null instead of rounding."""
    if not isinstance(data_type, (IntegralType, DecimalType)):
        return text.try_cast(data_type)
    scale = getattr(data_type, "scale", 0)
    is_exact = text.rlike(rf"\A[+-]?[0-9]*+(\.[0-9]{{0,{scale}}}0*+)?\z")
    return when(is_exact, text.try_cast(DecimalType(38, scale)).try_cast(data_type))
