"""Jobs that profile change log activity to help choose a restore point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_distinct
from pyspark.sql.types import TimestampNTZType

from rollbook.functions.search import bucket_index
from rollbook.operators.sketches import approx_distinct_by_day, approx_frequent_values
from rollbook.scratch import materialize
from rollbook.sources.catalog import Catalog, Source
from rollbook.tables import LOG

# A bulk statement has at least MIN_BULK_ENTRIES entries and 1 / BULK_THRESHOLD_DIVISOR of the log.
MIN_BULK_ENTRIES = 10
BULK_THRESHOLD_DIVISOR = 1_000


def find_bulk_statements(log_df: DataFrame) -> DataFrame:
    """Return (timestamp, action) pairs that meet the bulk thresholds, with entry and group counts.

    Nearly all timestamps are unique, so grouping by them would shuffle the whole log. A sketch
    finds the few candidates, and only those are counted exactly.
    """
    # Each row covers a minimum share of the log, so neither DataFrame exceeds a few thousand rows.
    frequent_df = approx_frequent_values(
        log_df, 1 / (BULK_THRESHOLD_DIVISOR + 1), time=col("action_date")
    )
    candidates_df = broadcast(frequent_df.select(col("value").alias("action_date")))
    entry_count = col("entries")
    return materialize(
        log_df.join(candidates_df, "action_date")
        .groupBy("action_date", "action")
        .agg(
            count("*").alias("entries"), count_distinct("group_id").alias("group_count")
        )
        .filter(
            (entry_count >= MIN_BULK_ENTRIES)
            & (entry_count * BULK_THRESHOLD_DIVISOR >= log_df.count())
        )
    )


def find_mass_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect bulk statements, such as an accidental mass delete, by shared timestamp and action.

    ``restore_to`` is the preceding timestamp in the log. Restoring to it includes all earlier
    changes and excludes the statement itself.
    """
    log_df = Catalog(spark, source).read(LOG)
    bulk_df = find_bulk_statements(log_df)
    # At most BULK_THRESHOLD_DIVISOR timestamps split the log into buckets. A statement's restore
    # point is the latest timestamp in the previous bucket.
    boundaries = sorted({row.action_date for row in bulk_df.collect()})
    bucket = bucket_index(col("action_date"), boundaries, TimestampNTZType())
    restore_points_df = log_df.groupBy((bucket + 1).alias("era")).agg(
        F.max("action_date").alias("restore_to")
    )
    return (
        bulk_df.withColumn("era", bucket)
        .join(broadcast(restore_points_df), "era", "left")
        .drop("era")
    )


def approx_students_changed(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct ids changed each day, and those affected by a rollback to that day."""
    log_df = (
        Catalog(spark, source)
        .read(LOG)
        .withColumn("log_day", col("action_date").cast("date"))
    )
    daily_df = approx_distinct_by_day(
        log_df, "log_day", ["old_student_id", "new_student_id"]
    )
    return daily_df.toDF("log_day", "entries", "ids_that_day", "ids_since")


def approx_busiest_keys(
    spark: SparkSession, source: Source, min_share: float = 0.0045
) -> DataFrame:
    """Estimate which groups and student ids account for at least ``min_share`` of log entries.

    The count error is less than 0.03% of the log size, so by default every key with at least 0.5%
    is reported and none with less than 0.4%.
    """
    hot_keys_df = approx_frequent_values(
        Catalog(spark, source).read(LOG),
        min_share,
        group=col("group_id"),
        student=coalesce("new_student_id", "old_student_id"),
    )
    return hot_keys_df.toDF("key_type", "key_id", "entries")
