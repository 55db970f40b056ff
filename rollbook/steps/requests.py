"""Apply a batch of requests, either as a batch job or as a streaming micro-batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rollbook.functions.times import TimestampLike
from rollbook.operators.changes import (
    WRITES,
    is_action,
    compute_net_patch,
    explode_affected_keys,
)
from rollbook.operators.grouping import semi_join
from rollbook.operators.load import LoadResult, validated_load
from rollbook.operators.schema import apply_defaults
from rollbook.operators.statements import (
    target_id,
    requests_to_statements,
    run_statements,
    was_applied,
)
from rollbook.operators.validate import with_error_details
from rollbook.scratch import materialize
from rollbook.sources.arrangements import NAME_HASH_COLUMN, name_hash
from rollbook.sources.runs import Run
from rollbook.spec import TableSpec
from rollbook.statuses import SKIPPED, UNKNOWN_ACTION
from rollbook.steps.bookkeeping import adjust_counters, get_next_ids, save_sequences
from rollbook.steps.entries import append_as_latest, to_log_entries
from rollbook.steps.reports import OUTCOMES, QUARANTINE, SET_ASIDE
from rollbook.tables import GROUPS, STUDENTS


def report_unhandled_requests(run: Run, requests: DataFrame, spec: TableSpec) -> None:
    """Report requests other than inserts, updates and deletes, so every request gets a status.

    The status is 'skipped' if another job handles the action, and 'unknown_action' otherwise.
    """
    unhandled = requests.filter(~is_action(*WRITES).eqNullSafe(True)).distinct()
    status = when(is_action(*spec.allowed["action"]), SKIPPED).otherwise(UNKNOWN_ACTION)
    run.report(SET_ASIDE, unhandled.withColumn("status", status))


def load_requests(run: Run, inserts: DataFrame, spec: TableSpec) -> None:
    """Load inserts, report outcomes, quarantine rejects, and update the sequence and group counters."""
    sequences = get_next_ids(run)
    groups = _look_up_groups(run, inserts, spec)
    find_candidates = partial(_find_conflict_candidates, run, spec)
    batch = apply_defaults(inserts, spec.defaults).select("request_no", *spec.columns)
    outcomes, sequences[spec.sequence] = validated_load(
        find_candidates, batch, spec, "request_no", sequences[spec.sequence], groups
    )
    save_sequences(run, sequences)
    result = LoadResult(run.keep(OUTCOMES, outcomes))
    run.append(spec, result.accepted)
    run.report(QUARANTINE, result.rejected)
    if spec.foreign_key:
        adjust_counters(run, result.accepted, None, spec.foreign_key)


def apply_requests(run: Run, requests: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply inserts, updates and deletes in order, report outcomes and advance the id sequence.

    Returns the applied changes.
    """
    sequences = get_next_ids(run)
    groups = _look_up_groups(run, requests, spec)
    statements, sequences[spec.sequence] = requests_to_statements(
        requests.filter(is_action(*WRITES)),
        spec,
        "request_no",
        sequences[spec.sequence],
        groups,
    )
    save_sequences(run, sequences)
    key_changes = "new_id" in requests.columns
    affected_rows = explode_affected_keys(statements).select(
        col("id").alias(spec.key), "after.*"
    )
    existing_rows = _find_conflict_candidates(run, spec, affected_rows)
    outcomes = run_statements(existing_rows, statements, spec, key_changes=key_changes)
    outcome_report = with_error_details(
        outcomes.withColumn(spec.key, col("new_id")), spec
    ).select(
        col("seq").alias("request_no"),
        "action",
        target_id().alias("id"),
        *("status", "code", "message", "old_id", "new_id", "before", "after"),
    )
    applied = (
        run.keep(OUTCOMES, outcome_report)
        .filter(was_applied())
        .withColumns({"at": lit(None).cast("timestamp_ntz"), "seq": col("request_no")})
        .select(*outcomes.columns)
    )
    run.merge(spec, compute_net_patch(applied))
    return applied


def apply_student_batch(
    run: Run, requests: DataFrame, logged_at: TimestampLike | None = None
) -> None:
    """Apply student requests, update the group counters and append log entries.

    All entries share the commit timestamp. Producer timestamps may disagree with the request
    order, which would make a restore replay the entries in the wrong order.
    """
    applied = apply_requests(run, requests, STUDENTS)
    adjust_counters(run, applied, "before.group_id", "after.group_id")
    append_as_latest(run, to_log_entries(applied, "seq"), ["seq"], logged_at)


def _look_up_groups(run: Run, requests: DataFrame, spec: TableSpec) -> DataFrame | None:
    if not spec.foreign_key:
        return None
    return run.look_up(GROUPS, requests.select(col(spec.foreign_key).alias(GROUPS.key)))


def _find_conflict_candidates(run: Run, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Return a superset of the stored rows that share a key or unique name with ``rows``."""
    key_matches = run.look_up(spec, rows)
    if not (run.incremental and spec.unique_name):
        return key_matches
    hashed_rows = run.base.read_names(spec, rows).select("*", name_hash(spec))
    name_matches = semi_join(
        hashed_rows, rows.select(name_hash(spec)), NAME_HASH_COLUMN
    ).drop(NAME_HASH_COLUMN)
    return materialize(
        semi_join(key_matches, rows, spec.key).unionByName(name_matches).distinct()
    )
