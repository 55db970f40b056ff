"""Resolve chains of statements blocked on each other's ids or names, without sequential traversal.

When ids are shifted by one, or names are shifted from row to row, each statement needs the value
that the previous one releases. If the first is rejected, nothing is released and all are rejected.
List ranking finds the head of each statement's dependency chain in a logarithmic number of passes,
regardless of how often the client retried the statement under new sequence numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from rollbook.operators.alternation import explode_claims
from rollbook.operators.grouping import semi_join, aggregate_by_key, union_by_name
from rollbook.operators.hot_joins import join_lookup
from rollbook.operators.ranking import rank_lists
from rollbook.operators.timeline import Timeline
from rollbook.scratch import materialize, materialize_counted
from rollbook.statuses import REFUSED


def reject_blocked_chains(
    statements: DataFrame, initial_state: DataFrame, tentative_verdicts: DataFrame
) -> DataFrame:
    """Set the tentative ``verdict`` to 'refused' for all statements in chains with a blocked head.

    ``statements`` and their ``initial_state`` are the slices from ``contention``. Only statements
    that fail regardless of other outcomes are updated, so correct verdicts stay correct.
    """
    wait_graph_df, dependent_count = materialize_counted(
        _build_wait_graph(statements, initial_state), isnotnull("parent")
    )
    if not dependent_count:
        return tentative_verdicts
    heads_df = wait_graph_df.filter(isnull("parent")).select(
        "node", col("node").alias("root")
    )
    dependents_df = semi_join(
        rank_lists(wait_graph_df.filter(isnotnull("parent"))), heads_df, "root"
    )
    blocked_df = union_by_name(heads_df, dependents_df).select(
        col("node").alias("seq"), lit(REFUSED).alias("stuck")
    )
    flagged_df = tentative_verdicts.join(blocked_df, "seq", "left")
    verdict = coalesce("stuck", "verdict")
    return materialize(flagged_df.withColumn("verdict", verdict).drop("stuck"))


def _build_wait_graph(statements: DataFrame, initial_state: DataFrame) -> DataFrame:
    """Return ``(block, node, parent)`` for statements that request an initially held id or label.

    ``parent`` is the latest preceding statement that could release it, or null if there is none. If
    the parent is blocked, so is every earlier attempt with the same signature (``wording``).
    Excludes statements that may depend on attempts with differing signatures, and rows that request
    their own label.
    """
    changes_key = ~col("old_id").eqNullSafe(col("new_id"))
    key_columns = {
        "left": when(changes_key, col("old_id")),
        "entered": when(changes_key, col("new_id")),
    }
    statements = statements.withColumns(
        key_columns | {"wording": struct("old_id", "new_id", "label")}
    )
    block_id = xxhash64("cluster", "slice").alias("block")
    claims_df = statements.select(
        block_id, "seq", "wording", explode_claims("entered", "label")
    )
    attempts_df = materialize(_find_release_attempts(statements, initial_state))

    is_ambiguous = (col("tried") == col("wording")) | (col("reworded_at") <= col("seq"))
    held_claims_df = join_lookup(
        claims_df, _find_held_claims(attempts_df, initial_state), "claim", "inner"
    )
    waiting_df = held_claims_df.filter(~is_ambiguous.eqNullSafe(True)).select(
        "claim", "seq", "block"
    )
    events_df, event_count = materialize_counted(
        union_by_name(waiting_df, attempts_df.select("claim", "seq"))
    )
    timeline = Timeline(events_df, "claim", ["seq"], balance=False, size=event_count)
    return (
        timeline.previous(events_df, hope=when(isnull("block"), col("seq")))
        .filter(isnotnull("block"))
        .groupBy("block", col("seq").alias("node"))
        .agg(when(count("hope") == count("*"), F.max("hope")).alias("parent"))
    )


def _find_release_attempts(
    statements: DataFrame, initial_state: DataFrame
) -> DataFrame:
    """Return ``(seq, wording, claim)`` for the initially held claims each statement could release.

    Any statement on a row counts as an attempt to release its label, since it may move the row to
    another key where it is later renamed.
    """
    initial_rows_df = initial_state.select(
        col("new_id").alias("old_id"), "label"
    ).filter(isnotnull("old_id"))
    labels_df = aggregate_by_key(initial_rows_df, "old_id", given_up=F.max("label"))
    matched_df = join_lookup(statements, labels_df, "old_id", "inner")
    return matched_df.select("seq", "wording", explode_claims("left", "given_up"))


def _find_held_claims(
    release_attempts: DataFrame, initial_state: DataFrame
) -> DataFrame:
    """Return each held ``claim`` with a summary of the attempts to release it.

    ``tried`` is the first attempt's signature, and ``reworded_at`` is the ``seq`` of the first
    attempt with a different signature.
    """
    signatures_df = release_attempts.groupBy("claim", "wording").agg(
        F.min("seq").alias("seq")
    )
    rank = row_number().over(Window.partitionBy("claim").orderBy("seq"))
    non_expiring_df = initial_state.withColumn(
        "new_id", when(isnull("expires"), col("new_id"))
    )
    events_df = union_by_name(
        non_expiring_df.select(
            explode_claims("new_id", "label"), lit(True).alias("held")
        ),
        signatures_df.withColumn("place", rank).filter("place <= 2"),
    )
    return aggregate_by_key(
        events_df,
        "claim",
        held=bool_or("held"),
        tried=F.max(when(col("place") == 1, col("wording"))),
        reworded_at=F.max(when(col("place") == 2, col("seq"))),
    ).filter("held")
