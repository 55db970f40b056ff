"""Historical and point-in-time queries over the change log.

These jobs assume every entry is valid, and replay the log ordered by timestamp, then entry id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lag, when

from rollbook.functions.times import TimestampLike, to_datetime
from rollbook.operators import history
from rollbook.operators.changes import ORDER_COLUMNS, to_key_events
from rollbook.operators.counters import to_membership_deltas, recount_children
from rollbook.operators.grouping import latest_per_key
from rollbook.operators.lineage import cluster_linked_keys, trace_lineage
from rollbook.plans.moments import LATER_RESTORE_POINT, RESTORE_POINT
from rollbook.scratch import materialize_and_clean_up
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run, commit_once
from rollbook.steps.feeds import read_feed, read_history, drop_student_names
from rollbook.tables import GROUPS, LOOKUP, STUDENT_REQUESTS


def group_sizes_as_of(
    spark: SparkSession, source: Source, moment: TimestampLike = RESTORE_POINT
) -> DataFrame:
    """Return the number of ``members`` each current group had as of ``moment``."""
    catalog = Catalog(spark, source)
    students = history.restore_as_of(
        drop_student_names(read_history(catalog, until=moment))
    )
    groups = catalog.read(GROUPS).select("id", "name")
    return recount_children(groups, students, "id", "group_id", "members")


def daily_group_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each group's end-of-day size for every day on which it changed.

    The log does not record which group a student left, so it is derived from the id's previous
    end-of-day state. Both windows have at most one row per calendar day in each partition,
    regardless of how many events an id or a group has.
    """
    events = to_key_events(drop_student_names(read_history(Catalog(spark, source))))
    dated_events = events.select(
        "id", col("at").cast("date").alias("log_day"), *ORDER_COLUMNS, "row.group_id"
    )
    previous_group_id = lag("group_id").over(
        Window.partitionBy("id").orderBy("log_day")
    )
    daily_states = latest_per_key(
        dated_events, ["id", "log_day"], ORDER_COLUMNS
    ).withColumn("left", previous_group_id)
    daily_deltas = (
        to_membership_deltas(daily_states, "left", "group_id", "log_day")
        .groupBy(col("parent_id").alias("group_id"), "log_day")
        .agg(F.sum("step").alias("net_change"))
        .filter(col("net_change") != 0)
    )
    member_count = F.sum("net_change").over(
        Window.partitionBy("group_id").orderBy("log_day")
    )
    return daily_deltas.select(
        "group_id", "log_day", member_count.alias("members"), "net_change"
    )


def student_versions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with every row version and its validity period.

    ``valid_to`` and ``ended_by`` are null for current versions.
    """

    def write_versions(run: Run) -> None:
        versions = history.row_versions(read_history(run.base)).select(
            col("seq").alias("log_id"),
            col("id").alias("student_id"),
            "row.*",
            col("at").alias("valid_from"),
            col("end.at").alias("valid_to"),
            col("end.seq").alias("ended_by"),
        )
        run.report("student_versions", versions)

    return commit_once(
        spark, source, target, "student_versions", write_versions
    ).report("student_versions")


def lookup_students_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Join each LOOKUP request to the row for its id at the request's ``as_of`` timestamp."""
    catalog = Catalog(spark, source)
    requests = read_feed(catalog, STUDENT_REQUESTS, LOOKUP)
    lookups = requests.select("request_no", "id", col("as_of").alias("at"))
    has_match = isnotnull("match.row")
    return history.lookup_as_of(to_key_events(read_history(catalog)), lookups).select(
        "request_no",
        "id",
        col("at").alias("as_of"),
        has_match.alias("found"),
        "match.row.*",
        when(has_match, col("match.seq")).alias("log_id"),
    )


def net_changes_between(
    spark: SparkSession,
    source: Source,
    since: TimestampLike = RESTORE_POINT,
    until: TimestampLike = LATER_RESTORE_POINT,
) -> DataFrame:
    """Collapse the changes between two timestamps into one net INSERT, UPDATE or DELETE per id."""
    changes = read_history(
        Catalog(spark, source), until=max(map(to_datetime, (since, until)))
    )
    return history.net_changes(changes, since, until).select(
        coalesce("old_id", "new_id").alias("id"),
        "action",
        col("before.name").alias("old_name"),
        col("before.group_id").alias("old_group_id"),
        col("after.name").alias("new_name"),
        col("after.group_id").alias("new_group_id"),
    )


def group_transfer_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count transfers by source and destination group, with the first and last timestamps."""
    changes = drop_student_names(read_history(Catalog(spark, source)))
    to_group_id = when(isnotnull("new_id"), col("after.group_id"))
    events = to_key_events(
        changes.withColumn("to_group_id", to_group_id), "old_id", "to_group_id"
    )
    time_bounds = (F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    return (
        history.with_prior_event(events)
        .withColumn("from_group_id", col("prior.row.group_id"))
        .filter(
            (col("id") == col("old_id")) & (col("from_group_id") != col("to_group_id"))
        )
        .groupBy("from_group_id", "to_group_id")
        .agg(count("*").alias("moves"), *time_bounds)
    )


def trace_student_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each entry that writes a row a student identity, stable across id changes and reuse.

    The identity consists of the log entry id and the student id with which the row first appeared.
    """
    lineage = materialize_and_clean_up(
        spark, lambda: trace_lineage(read_history(Catalog(spark, source)))
    )
    return lineage.toDF(
        "log_id", "student_id", "first_log_id", "first_student_id", "id_changes"
    )


def linked_id_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of ids linked by id changes.

    A partial restore must not split a component.
    """
    clusters = materialize_and_clean_up(
        spark, lambda: cluster_linked_keys(read_history(Catalog(spark, source)))
    )
    return clusters.withColumnRenamed("id", "student_id")
