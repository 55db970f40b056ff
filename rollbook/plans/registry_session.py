"""Apply interleaved group and student requests with the same results as serial execution.

Group requests never depend on students, so the session is computed in phases:

1. Apply the group requests on their own. This determines each group's id at any point, and its
   *assignment* (the ``home`` column): its final id, or the request that deletes it.
2. Look up the assignment for each student request's group id as of the request's sequence number.
3. Resolve the final assignment of every stored or candidate row through later moves for its name.
   This gives the request that would cascade-delete the row, or otherwise its final group.
4. Apply the student requests, expiring each row at its cascade delete.
5. For the log, join every row version to the group changes within its validity interval.

A request is therefore joined only to the students it changes, and only for logging.
Stored students whose id, name and group are unaffected by any request bypass these phases.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    named_struct,
    struct,
    when,
    zeroifnull,
)

from rollbook.functions.text import is_null_or_empty
from rollbook.functions.times import TimestampLike
from rollbook.operators.changes import (
    DELETE,
    UPDATE,
    WRITES,
    apply_patch,
    table_to_patch,
    is_key_change,
    is_action,
    to_key_events,
    compute_net_patch,
    explode_affected_keys,
)
from rollbook.operators.counters import recount_children
from rollbook.operators.grouping import (
    flag_likely_keys,
    semi_join,
    aggregate_by_key,
    union_by_name,
)
from rollbook.operators.history import lookup_as_of
from rollbook.operators.hot_joins import join_lookup
from rollbook.operators.intervals import join_events_in_intervals
from rollbook.operators.statements import (
    target_id,
    requests_to_statements,
    run_statements,
    was_applied,
)
from rollbook.operators.timeline import Timeline
from rollbook.scratch import materialize, materialize_counted
from rollbook.sources.catalog import Source
from rollbook.sources.runs import Run, commit_once
from rollbook.spec import TableSpec
from rollbook.statuses import APPLIED, SKIPPED
from rollbook.steps.bookkeeping import get_next_ids, save_sequences
from rollbook.steps.entries import append_as_latest, to_log_entries
from rollbook.steps.feeds import read_feed
from rollbook.steps.reports import OUTCOMES
from rollbook.tables import (
    GROUPS,
    GROUP_REQUESTS,
    MISSING_GROUP,
    MOVE,
    STUDENTS,
    STUDENT_REQUESTS,
)

# Tie-breaker for a group request and a student request with the same request number.
_GROUP_TURN, _STUDENT_TURN = 0, 1


def run_registry_session(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    logged_at: TimestampLike | None = None,
) -> DataFrame:
    """Apply all group and student requests in request order, and commit all tables atomically.

    Group deletes and id changes cascade to students, and a MOVE reassigns every student who has
    the given name at that point. If two requests share a number, the group request runs first.
    All counters are recomputed at the end.

    A log entry with timestamp ``logged_at`` is appended for each applied insert, update and delete,
    and for each student whose group id changes or who is cascade-deleted. A DELETE entry holds the
    row as it was at the time of deletion.

    Returns every request with its ``status`` and the number of ``students`` that it inserted,
    updated, moved by name or deleted. Requests that do not write are 'skipped'.
    """
    work = partial(_run_session, logged_at=logged_at)
    version = commit_once(
        spark, source, target, "run_registry_session", work, logged_at=logged_at
    )
    return version.report(OUTCOMES)


def _run_session(run: Run, logged_at: TimestampLike | None) -> None:
    sequences = get_next_ids(run)
    group_statements, student_statements = (
        requests_to_statements(
            read_feed(run.base, request_spec, *WRITES),
            spec,
            "request_no",
            sequences[spec.sequence],
        )
        for request_spec, spec in (
            (GROUP_REQUESTS, GROUPS),
            (STUDENT_REQUESTS, STUDENTS),
        )
    )
    sequences[GROUPS.sequence] = group_statements.next_start
    sequences[STUDENTS.sequence] = student_statements.next_start
    save_sequences(run, sequences)

    groups = run.read(GROUPS).withColumn("origin", _stable_group_key("stored", "id"))
    group_outcomes = materialize(_run_group_statements(groups, group_statements.rows))
    group_changes = group_outcomes.filter(was_applied())
    assignments = materialize(_build_assignment_events(groups, group_changes))

    requests = union_by_name(
        student_statements.rows, materialize(_read_move_requests(run))
    )
    affected, unaffected = _split_students(run.read(STUDENTS), requests, group_changes)
    rows = _with_final_assignment(
        _build_student_rows(affected, requests, assignments), requests
    )
    stored = rows.filter(isnull("seq")).select(col("new_id").alias("id"), "after.*")
    statements = rows.filter(is_action(*WRITES))
    outcomes = materialize(
        run_statements(stored, statements, STUDENTS, expires="deleted_by")
    )
    applied = outcomes.filter(was_applied())
    versions = materialize(_build_row_versions(stored, applied))
    latest_versions = versions.filter(isnull("replaced_by"))

    groups = apply_patch(groups, compute_net_patch(group_changes)).drop("origin")
    _write_tables(run, groups, latest_versions, unaffected)
    cascaded = latest_versions.filter(isnotnull("deleted_by"))
    moves = _count_students_per_move(
        rows.filter(is_action(MOVE)), stored, applied, cascaded
    )
    run.report(
        OUTCOMES, _build_request_results(run, group_outcomes, outcomes, moves, cascaded)
    )
    reassignments = _find_group_reassignments(
        versions, rows.filter(_is_valid_move()), group_changes
    )
    entries = to_log_entries(
        _build_student_changes(applied, versions, reassignments), "tick"
    )
    append_as_latest(run, materialize(entries), ["tick", "old_student_id"], logged_at)


def _write_tables(
    run: Run, groups: DataFrame, last: DataFrame, unaffected: DataFrame
) -> None:
    remaining = last.filter(isnull("deleted_by"))
    remaining = remaining.select("id", "name", col("final_group_id").alias("group_id"))
    students = union_by_name(remaining, unaffected)
    run.replace(STUDENTS, students)
    run.replace(GROUPS, recount_children(groups, students, "id", "group_id", "c_val"))


def _stable_group_key(kind: str, number: str) -> Column:
    """Build a group key that is stable across id changes, from its stored id or creating request."""
    return concat_ws(" ", lit(kind), col(number).cast("string"))


def _group_assignment(
    final_group_id: Column, deleted_by: Column | None = None
) -> Column:
    deleted_by = lit(None).cast("bigint") if deleted_by is None else deleted_by
    return struct(
        final_group_id.alias("final_group_id"),
        deleted_by.alias("deleted_by"),
        lit(None).cast("string").alias("origin"),
        lit(None).cast("bigint").alias("offered_by"),
    )


def _logical_time(seq: Column | str, tie_breaker: int) -> Column:
    """Build a logical timestamp. Stored rows have a null ``seq``, so they sort before all requests."""
    return named_struct(lit("seq"), seq, lit("turn"), lit(tie_breaker))


def _earliest_logical_time(**turns: int) -> Column:
    """Return the earliest logical time in the named columns, or the session end if all are null."""
    times = [
        when(isnotnull(name), _logical_time(name, tie_breaker))
        for name, tie_breaker in turns.items()
    ]
    return least(*times, _logical_time(lit(2**63 - 1), _STUDENT_TURN + 1))


def _is_valid_move() -> Column:
    return is_action(MOVE) & isnull("fault") & ~is_null_or_empty(col("after.name"))


def _run_group_statements(groups: DataFrame, statements: DataFrame) -> DataFrame:
    after = col("after").withField("origin", _stable_group_key("request", "seq"))
    return run_statements(
        groups, statements.withColumn("after", after), GROUPS, kept=("origin",)
    )


def _build_assignment_events(groups: DataFrame, changes: DataFrame) -> DataFrame:
    """Build ``(id, seq, row)`` events that map a group id to its assignment from ``seq`` onward."""
    final_states = aggregate_by_key(
        changes.withColumn("origin", coalesce("before.origin", "after.origin")),
        "origin",
        home=max_by(
            _group_assignment(col("new_id"), when(is_action(DELETE), col("seq"))), "seq"
        ),
    )
    events = union_by_name(table_to_patch(groups), to_key_events(changes)).select(
        "id", "seq", "row.origin"
    )
    assignment = when(
        isnotnull("origin"), coalesce("home", _group_assignment(col("id")))
    )
    assignment = assignment.withField("origin", col("origin")).withField(
        "offered_by", col("seq")
    )
    return events.join(final_states, "origin", "left").select(
        "id", "seq", assignment.alias("row")
    )


def _read_move_requests(run: Run) -> DataFrame:
    row = struct(*STUDENTS.payload).alias("after")
    moves = read_feed(run.base, STUDENT_REQUESTS, MOVE)
    return moves.select(col("request_no").alias("seq"), "action", row)


def _split_students(
    students: DataFrame, requests: DataFrame, group_changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored students into those a request may affect and those that stay unchanged."""
    moved_names = requests.filter(is_action(MOVE)).select("after.name")
    released_group_ids = group_changes.filter(
        is_action(DELETE) | is_key_change()
    ).select("old_id")
    ids = (
        explode_affected_keys(requests)
        .select("id", lit(True).alias("by_id"))
        .distinct()
    )
    flagged = flag_likely_keys(
        students.join(ids, "id", "left"), moved_names, "name", "by_name"
    )
    flagged = flag_likely_keys(
        flagged, released_group_ids.toDF("group_id"), "group_id", "by_group"
    )
    may_be_affected = isnotnull("by_id") | col("by_name") | col("by_group")
    classified = materialize(
        flagged.select(*students.columns, may_be_affected.alias("met"))
    )
    return classified.filter("met").drop("met"), classified.filter("NOT met").drop(
        "met"
    )


def _build_student_rows(
    students: DataFrame, requests: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Union statements, moves and stored rows (null ``seq``), with their assignment in ``home``.

    A stored orphan is assigned to the first group that takes the missing id, if any.
    """
    row = struct(*STUDENTS.payload).alias("after")
    probes = requests.filter(~is_action(DELETE)).withColumn("id", col("after.group_id"))
    resolved_requests = (
        lookup_as_of(assignments, probes, time="seq")
        .withColumn("home", col("match.row"))
        .withColumn("fault", coalesce("fault", when(isnull("home"), MISSING_GROUP)))
        .drop("id", "match")
    )

    available = assignments.filter(isnotnull("row")).withColumnRenamed("id", "group_id")
    first_assignments = aggregate_by_key(
        available, "group_id", home=F.min(struct("seq", "row"))["row"]
    )
    assignment = coalesce("home", _group_assignment(col("group_id"))).alias("home")
    stored = join_lookup(students, first_assignments, "group_id")
    stored = stored.select(col("id").alias("new_id"), row, assignment)
    return union_by_name(resolved_requests, requests.filter(is_action(DELETE)), stored)


def _with_final_assignment(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Add to ``after`` the row's assignment after all later moves, and its own seq as ``set_by``.

    Only rows whose name may match a move are sorted by name. The rest keep their assignment.
    """
    flagged = flag_likely_keys(
        rows, requests.filter(is_action(MOVE)), "after.name", "may_move"
    )
    flagged, row_count = materialize_counted(flagged, col("may_move"))
    candidates = flagged.filter("may_move").withColumn("name", col("after.name"))
    timeline = Timeline(candidates, "name", ["seq", "new_id"], size=row_count)
    is_move = _is_valid_move()
    is_final = isnull("next_move") | (col("home.deleted_by") <= col("next_move"))
    candidates = timeline.following(
        candidates,
        next_move=when(is_move, col("seq")),
        next_group_id=when(is_move, col("after.group_id")),
    )
    candidates = timeline.following(
        candidates, later_home=when(is_move & is_final, col("home"))
    )
    candidates = candidates.withColumn(
        "last", when(is_final, col("home")).otherwise(col("later_home"))
    )
    resolved = union_by_name(
        materialize(candidates.drop("name", "later_home")),
        flagged.filter("NOT may_move").withColumn("last", col("home")),
    )
    after = struct(
        "after.*",
        col("seq").alias("set_by"),
        *("home.origin", "home.offered_by", "next_move", "next_group_id"),
        *("last.final_group_id", "last.deleted_by"),
    )
    return resolved.withColumn("after", when(isnotnull("after"), after)).select(
        *rows.drop("home").columns
    )


def _build_row_versions(stored: DataFrame, applied: DataFrame) -> DataFrame:
    """Return every row version, with the superseding student request, if any, in ``replaced_by``."""
    created = applied.filter(isnotnull("after")).select(
        col("new_id").alias("id"), "after.*"
    )
    replaced = applied.filter(isnotnull("before")).select(
        "old_id", "before", col("seq").alias("replaced_by")
    )
    join_condition = (col("id") == col("old_id")) & col("set_by").eqNullSafe(
        col("before.set_by")
    )
    return (
        union_by_name(stored, created)
        .join(replaced, join_condition, "left")
        .drop("old_id", "before")
    )


def _find_group_reassignments(
    versions: DataFrame, moves: DataFrame, group_changes: DataFrame
) -> DataFrame:
    """Return ``(id, tick, name, group_id)`` wherever a move or group id change may affect a student.

    A row tracks its own group's id changes until the next move for its name. After that it shares
    one group history with the other rows of that name. This history is computed once per name and
    excludes no-op moves.
    """
    valid_from = greatest(
        _logical_time("offered_by", _GROUP_TURN), _logical_time("set_by", _STUDENT_TURN)
    )
    valid_to = _earliest_logical_time(replaced_by=_STUDENT_TURN, deleted_by=_GROUP_TURN)
    moved_at = _earliest_logical_time(next_move=_STUDENT_TURN)
    moves = moves.select("after.*")

    key_changes = group_changes.filter(is_key_change())
    new_ids = key_changes.select(
        "after.origin", _logical_time("seq", _GROUP_TURN), "new_id"
    )
    members = union_by_name(versions, moves)
    intervals = members.select(
        "id", "set_by", "name", "origin", valid_from, least(valid_to, moved_at)
    )
    cascaded_updates = materialize(_changes_in_intervals(intervals, new_ids))

    name_history = union_by_name(
        moves.select(
            "name", _logical_time("set_by", _STUDENT_TURN).alias("tick"), "group_id"
        ),
        cascaded_updates.filter(isnull("id")).drop("id"),
    )
    name_history = Timeline(name_history, "name", ["tick"]).previous(
        name_history, left=col("group_id")
    )
    transitions = materialize(
        name_history.filter(col("left") != col("group_id")).drop("left")
    )
    moved = versions.filter(moved_at < valid_to)
    first_moves = moved.select("id", moved_at, "name", "next_group_id").toDF(
        *cascaded_updates.columns
    )
    later_changes = _changes_in_intervals(
        moved.select("id", "set_by", "name", "name", moved_at, valid_to), transitions
    )
    return materialize(
        union_by_name(
            cascaded_updates.filter(isnotnull("id")), first_moves, later_changes
        )
    )


def _changes_in_intervals(spans: DataFrame, events: DataFrame) -> DataFrame:
    spans = spans.toDF("id", "set_by", "name", "track", "since", "until")
    matched = join_events_in_intervals(spans, events.toDF("track", "tick", "group_id"))
    return matched.select("id", "tick", "name", "group_id")


def _build_student_changes(
    applied: DataFrame, versions: DataFrame, reassignments: DataFrame
) -> DataFrame:
    """Build the changes to log, with logical time in ``tick``. Deleted rows carry their last group."""
    requested = applied.withColumn("tick", _logical_time("seq", _STUDENT_TURN))
    cascaded = versions.filter(isnull("replaced_by") & isnotnull("deleted_by"))
    deletes = union_by_name(
        requested.filter(is_action(DELETE)).selectExpr(
            "old_id AS id", "tick", "before.name"
        ),
        cascaded.select(
            "id", _logical_time("deleted_by", _GROUP_TURN).alias("tick"), "name"
        ),
    )
    events = union_by_name(
        reassignments.withColumn("action", lit(UPDATE)),
        deletes.withColumn("action", lit(DELETE)),
    )
    initial_groups = versions.select(
        "id", _logical_time("set_by", _STUDENT_TURN).alias("tick"), "group_id"
    )
    events, row_count = materialize_counted(
        union_by_name(events, semi_join(initial_groups, events, "id"))
    )
    events = Timeline(events, "id", ["tick"], size=row_count).previous(
        events, left=col("group_id")
    )
    is_change = is_action(DELETE) | is_action(UPDATE) & (col("left") != col("group_id"))
    derived = events.filter(is_change).select(
        "tick",
        "action",
        col("id").alias("old_id"),
        when(is_action(UPDATE), col("id")).alias("new_id"),
        struct("name", col("left").alias("group_id")).alias("before"),
        struct("name", "group_id").alias("after"),
    )
    upserts = requested.filter(~is_action(DELETE)).drop("before")
    return union_by_name(
        derived, upserts.withColumn("after", struct("after.name", "after.group_id"))
    )


def _count_students_per_move(
    moves: DataFrame, stored: DataFrame, applied: DataFrame, cascaded: DataFrame
) -> DataFrame:
    """Add to each move the number of ``students`` matching its name at that point.

    Rows with a null ``next_move`` exist only after the last move for their name and are excluded.
    """

    def to_deltas(rows: DataFrame, seq: str, delta: int) -> DataFrame:
        with_next_move = rows.filter(isnotnull("next_move"))
        return with_next_move.select("name", seq, lit(delta)).toDF(
            "name", "seq", "step"
        )

    moves = moves.select("seq", "action", "fault", "after.name")
    deltas = union_by_name(
        to_deltas(stored, "set_by", 1),
        to_deltas(applied.select("seq", "after.*"), "seq", 1),
        to_deltas(applied.select("seq", "before.*"), "seq", -1),
        to_deltas(cascaded, "deleted_by", -1),
    )
    net_deltas = deltas.groupBy("name", "seq").agg(F.sum("step").alias("step"))
    rows, row_count = materialize_counted(union_by_name(net_deltas, moves))
    # Deltas have a null action, so they sort before a move with the same seq.
    timeline = Timeline(rows, "name", ["seq", "action"], size=row_count)
    return timeline.total_before(rows, students=col("step")).filter(is_action(MOVE))


def _build_request_results(
    run: Run,
    groups: DataFrame,
    students: DataFrame,
    moves: DataFrame,
    cascaded: DataFrame,
) -> DataFrame:
    def to_results(
        spec: TableSpec, rows: DataFrame, key: Column, count: Column
    ) -> DataFrame:
        return rows.select(
            lit(spec.name).alias("table_name"),
            col("seq").alias("request_no"),
            "action",
            key.cast("bigint").alias("id"),
            "status",
            zeroifnull(when(was_applied(), count)).cast("bigint").alias("students"),
        )

    def build_skipped_results(spec: TableSpec, *handled_actions: str) -> DataFrame:
        unhandled = run.read(spec).filter(~is_action(*handled_actions).eqNullSafe(True))
        rows = unhandled.withColumns({"seq": col("request_no"), "status": lit(SKIPPED)})
        return to_results(spec, rows, col("id"), lit(0)).distinct()

    cascade_counts = cascaded.groupBy(col("deleted_by").alias("seq")).count()
    moves = moves.withColumn("status", coalesce("fault", lit(APPLIED)))
    return union_by_name(
        to_results(
            GROUP_REQUESTS,
            groups.join(cascade_counts, "seq", "left"),
            target_id(),
            col("count"),
        ),
        to_results(STUDENT_REQUESTS, students, target_id(), lit(1)),
        to_results(STUDENT_REQUESTS, moves, lit(None), col("students")),
        build_skipped_results(GROUP_REQUESTS, *WRITES),
        build_skipped_results(STUDENT_REQUESTS, *WRITES, MOVE),
    )
