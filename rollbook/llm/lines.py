"""Remove boilerplate: lines that appear on many distinct sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.corpus import (
    join_by_document_key,
    document_key,
    salted_join,
    unique_column_name,
)
from rollbook.scratch import materialize

_WHITESPACE = " \t\r\x0b\x0c"

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site: Column | str = "source",
    spare_mirrors: bool = False,
    count_as: str = "n_removed_lines",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from all documents.

    Texts are split on line feeds, and lines are trimmed and compared by a 64-bit hash. Blank lines
    are always kept, as are lines found on fewer sites, regardless of frequency. With
    ``spare_mirrors``, a document that contains only boilerplate is treated as a mirror and left
    unchanged, so that document-level deduplication can keep one copy.

    Preserves all rows and columns, cleans ``text``, and writes the number of removed lines to
    ``count_as``, replacing any column of that name. Null and empty texts are unchanged. A null
    site does not count toward ``min_sites``, but its documents are still cleaned. Duplicate rows
    and rows with a null id are kept and cleaned. Empty input produces empty output.
    """
    lines_df = materialize(explode_hashed_lines(docs, site))
    boilerplate_df = find_boilerplate_lines(lines_df, min_sites, sketch_bits)
    matched_df = salted_join(
        lines_df, boilerplate_df, "line", struct("key", "line_no"), "inner"
    )
    removals_df = matched_df.groupBy("key").agg(
        collect_set("line_no").alias("line_nos")
    )

    joined_df, removals_col = join_by_document_key(docs, removals_df, "left")
    removed_line_nos = col(removals_col)["line_nos"]
    cleaned_col = unique_column_name(joined_df, "rest")
    should_update = isnotnull(cleaned_col)
    if spare_mirrors:
        should_update &= btrim(cleaned_col, lit(_WHITESPACE + "\n")) != ""
    output_columns = {
        "text": when(should_update, col(cleaned_col)).otherwise(col("text")),
        count_as: when(should_update, size(removed_line_nos)).otherwise(0).cast("long"),
    }
    cleaned_df = joined_df.withColumn(
        cleaned_col, when(removed_line_nos.isNotNull(), _remove_lines(removed_line_nos))
    )
    return cleaned_df.withColumns(output_columns).drop(
        *{removals_col, cleaned_col} - {count_as}
    )


def explode_hashed_lines(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return document ``key``, ``site`` hash, ``line_no`` and ``line`` hash per non-blank line."""
    site = col(site) if isinstance(site, str) else site
    keyed_df = docs.select(document_key().alias("key"), site.alias("site"), "text")
    trimmed = btrim("content", lit(_WHITESPACE))
    return (
        keyed_df.withColumn("site", when(isnotnull("site"), xxhash64("site")))
        .select(
            "key", "site", posexplode(split("text", "\n")).alias("line_no", "content")
        )
        .filter(trimmed != "")
        .select("key", "site", "line_no", xxhash64(trimmed).alias("line"))
    )


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return the ``line`` hashes that occur on at least ``min_sites`` distinct sites.

    Each task builds a HyperLogLog sketch of the sites per line, and the aggregation merges them,
    so even a line on every page costs only one small sketch per task. Exact distinct counts are
    computed only for lines whose estimate is within the error margin of the threshold.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1.")
    error_margin = max(
        1.0, min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    candidates_df = materialize(
        lines_df.groupBy("line")
        .agg(estimate.alias("sites"))
        .filter(col("sites") >= min_sites - error_margin)
    )
    is_above_margin = col("sites") > min_sites + error_margin
    verified_df = (
        lines_df.select("line", "site")
        .distinct()
        .join(candidates_df.filter(~is_above_margin), "line", "left_semi")
        .groupBy("line")
        .agg(count("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return candidates_df.filter(is_above_margin).unionByName(verified_df).select("line")


def _remove_lines(line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the lines to a lambda variable so Spark does not re-split the text for each line.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]
