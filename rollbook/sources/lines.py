"""Encode and decode numbered text lines, and parse lines into table rows.

Text files have no row order, so each line is prefixed with its line number and a tab. A null line
is stored as the number alone. Embedded line breaks are percent-encoded to keep files splittable.
Plain exports without line numbers are also supported, and are ordered by file name and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.times import parse_day_first
from rollbook.spec import TableSpec

# The escape character comes first, so that it is encoded first and decoded last.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"

POSITION_COLUMN = "place"


def encode_lines(lines: DataFrame) -> DataFrame:
    """Encode ``(line_no, line)`` as the single column that ``write.text`` expects."""
    text = col("line")
    for char, escaped in _ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    return lines.select(
        concat_ws("\t", col("line_no").cast("string"), text).alias("value")
    )


def decode_lines(raw_df: DataFrame) -> DataFrame:
    """Decode ``read.text`` rows into ``(line_no, line, block)``, leaving unnumbered lines as is."""
    parts = split("value", "\t", 2)
    text = get(parts, 1)
    for char, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    line_no = parts[0].try_cast("bigint")
    line = when(line_no.isNull(), col("value")).otherwise(text)
    block = when(
        line_no.isNull(), struct("_metadata.file_path", "_metadata.file_block_start")
    )
    return raw_df.select(
        line_no.alias("line_no"), line.alias("line"), block.alias("block")
    )


def with_line_position(decoded_df: DataFrame) -> DataFrame:
    """Replace ``block`` with ``place``, a sort key that only duplicate lines share.

    Duplicates have the same line number and text. Unnumbered lines sort first and are never
    treated as duplicates. The input must still be in its original read order.
    """
    row_id = when(isnull("line_no"), monotonically_increasing_id())
    position = struct(
        "line_no", "block", coalesce(row_id, xxhash64("line")).alias("within")
    )
    return decoded_df.withColumn(POSITION_COLUMN, position).drop("block")


def parse_fields(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's columns by parsing the unquoted, pipe-delimited fields of ``line``.

    Empty fields become null. A line is flagged ``malformed`` if it is null, has the wrong number
    of fields, or has a field that cannot be cast to its type. Its parsed columns are then all null.
    """
    split_df = lines.withColumn("_fields", split("line", r"\|", len(spec.columns) + 1))
    empty = lit("")
    fields = {
        name: nullif(get("_fields", i), empty) for i, name in enumerate(spec.columns)
    }
    parsed_df = split_df.withColumns(
        {name: _cast_field(field, spec.columns[name]) for name, field in fields.items()}
    )
    is_valid = array_size("_fields") == len(spec.columns)
    for name, field in fields.items():
        is_valid &= field.isNull() | isnotnull(name)
    flagged_df = parsed_df.withColumn("malformed", ~is_valid.eqNullSafe(True))
    columns = [when(~col("malformed"), col(name)).alias(name) for name in spec.columns]
    return flagged_df.select(*lines.columns, "malformed", *columns)


def _cast_field(field: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))
    if data_type == "timestamp_ntz":
        return parse_day_first(field)
    return field.try_cast(data_type)
