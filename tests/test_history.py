"""Tests for point-in-time restores and the invariants shared by the changelog jobs."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from rollbook.operators.changes import capture_changes
from rollbook.operators.history import restore_as_of
from rollbook.operators.replay import replay_log, strict_restore
from rollbook.plans import changelog, restore, roster, sql_access, students, undo
from rollbook.plans.moments import LATER_RESTORE_POINT, RESTORE_POINT
from rollbook.sources.catalog import Catalog
from rollbook.steps.feeds import log_to_changes, read_history
from rollbook.tables import GROUPS, LOG, STUDENTS
from tests import serial
from tests.datasets import LOG_WITH_GAPS, timestamp_at_minute, read_tables
from tests.expectations import expected_rows
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_df,
    local_path,
    rows,
    read_text_files,
)

AFTER_ENTRY_6 = [(1, "Ana B", 1), (20, "Ben", 3)]
AFTER_ENTRY_10 = [*AFTER_ENTRY_6, (2, "Dee", 2)]


def restore_rows(spark, source, until=None):
    return rows(restore_as_of(read_history(Catalog(spark, source), until=until)))


@pytest.fixture
def gappy(make_source):
    groups = [(1, "Oak", 9), (2, "Elm", 9), (3, "Ash", 9), (4, "Yew", 9)]
    return make_source(
        students_log=LOG_WITH_GAPS, study_groups=groups, students=[(99, "Today", 4)]
    )


def test_unvalidated_and_strict_replays_match_only_on_consistent_log(spark):
    def make_changes(count):
        return log_to_changes(make_df(spark, LOG.schema, LOG_WITH_GAPS[:count]))

    assert_rows(restore_as_of(make_changes(11), timestamp_at_minute(6)), AFTER_ENTRY_6)
    assert_rows(replay_log(make_changes(6), STUDENTS).table, AFTER_ENTRY_6)
    assert_rows(replay_log(make_changes(10), STUDENTS).table, AFTER_ENTRY_10)
    spurious_rows = [(3, "Ghost", 1), (31, "Phantom 2", 1)]
    assert_rows(restore_as_of(make_changes(10)), AFTER_ENTRY_10 + spurious_rows)


def test_restore_recounts_groups_and_trims_log_at_call_time(spark, gappy, target):
    result = restore.restore_students(
        spark,
        gappy,
        target,
        "01/09/24 00:08:00.000000000",
        call_time=timestamp_at_minute(11),
    )
    assert_rows(result, [(*row, True) for row in AFTER_ENTRY_10])
    catalog = Catalog(spark, target)
    assert_rows(
        rows(catalog.read(GROUPS), "id", "c_val"), [(1, 1), (2, 1), (3, 1), (4, 0)]
    )
    assert_rows(catalog.read(LOG), LOG_WITH_GAPS[:10])
    assert_rows(catalog.report("conflict"), [])


def test_restore_conflict_is_reported_and_leaves_tables_unchanged(spark, gappy, target):
    result = restore.restore_students(
        spark, gappy, target, timestamp_at_minute(11), call_time=timestamp_at_minute(3)
    )
    assert_rows(result, [(99, "Today", 4, False)])
    after = Catalog(spark, target)
    before = Catalog(spark, gappy)
    assert_rows(
        after.report("conflict"), [(11, timestamp_at_minute(11), 1, "duplicate_id", 3)]
    )
    assert all(
        after.layout(spec) == before.layout(spec) for spec in (STUDENTS, GROUPS, LOG)
    )


def test_null_key_conflict_aborts_restore(spark):
    log = make_df(
        spark, LOG.schema, [(1, "INSERT", None, None, "Ana", 1, timestamp_at_minute(1))]
    )
    table, conflict = strict_restore(log_to_changes(log), STUDENTS)
    assert table is None
    assert_rows(conflict, [(timestamp_at_minute(1), 1, None, "null_id", 0)])


def test_replay_applies_valid_entries_and_quarantines_the_rest(spark, gappy, target):
    restore.replay_log_outcomes(spark, gappy, target)
    catalog = Catalog(spark, target)
    assert_rows(catalog.read(STUDENTS), AFTER_ENTRY_10)
    reasons = {7: "no_match", 9: "no_match", 10: "no_match", 11: "duplicate_id"}
    skipped = [
        (*entry, reasons[entry[0]]) for entry in LOG_WITH_GAPS if entry[0] in reasons
    ]
    assert_rows(catalog.report("quarantine"), skipped)


def test_key_change_is_captured_only_from_removed_key_to_new_key(spark):
    before = make_df(
        spark, "k bigint, v string", [(1, "a"), (2, "b"), (3, None), (4, "d")]
    )
    after = make_df(spark, "k bigint, v string", [(10, "a"), (3, None), (4, "b")])
    key_map = make_df(spark, "old_id bigint, new_id bigint", [(1, 10), (2, 4)])
    assert_rows(
        rows(
            capture_changes(before, after, "k", key_map),
            "action",
            "old_id",
            "new_id",
            "after.v",
        ),
        [("UPDATE", 1, 10, "a"), ("DELETE", 2, None, None), ("UPDATE", 4, 4, "b")],
    )


def test_log_replay_matches_stored_students_after_catch_up(spark, tangled, target):
    changelog.catch_up_log(spark, tangled, target)
    assert restore_rows(spark, target) == rows(Catalog(spark, tangled).read(STUDENTS))
    assert changelog.catch_up_log(spark, target).isEmpty()


def test_catch_up_creates_missing_log(spark, tmp_path, target):
    make_df(spark, STUDENTS.schema, AFTER_ENTRY_6).write.parquet(
        f"{tmp_path}/new/students.parquet"
    )
    entries = changelog.catch_up_log(spark, f"{tmp_path}/new", target)
    assert_rows(rows(entries, "id", "action"), [(1, "INSERT"), (2, "INSERT")])
    assert_rows(restore_rows(spark, target), AFTER_ENTRY_6)


def test_full_replay_with_corrections_matches_restored_table(spark, tangled, tmp_path):
    changelog.catch_up_log(spark, tangled, f"{tmp_path}/1")
    changelog.restore_correction_entries(
        spark, f"{tmp_path}/1", f"{tmp_path}/2", logged_at=datetime(2026, 1, 1)
    )
    assert_rows(
        restore_rows(spark, f"{tmp_path}/2"),
        expected_rows(restore.restore_as_of, tangled),
    )
    assert max(rows(Catalog(spark, f"{tmp_path}/2").read(LOG), "id").values()) == 1


def test_tracking_id_changes_logs_same_roster_in_fewer_entries(
    spark, tangled, tmp_path
):
    changelog.catch_up_log(spark, tangled, f"{tmp_path}/0")
    source = [f"{tmp_path}/0", tangled]
    baseline = roster.capture_roster_changes(spark, source, f"{tmp_path}/1")
    with_id_tracking = roster.capture_roster_id_changes(spark, source, f"{tmp_path}/2")
    assert with_id_tracking.count() < baseline.count()
    assert restore_rows(spark, f"{tmp_path}/1") == restore_rows(spark, f"{tmp_path}/2")


def test_compaction_preserves_later_restores_and_is_idempotent(spark, tangled, target):
    compacted = rows(
        changelog.compact_log(spark, tangled, target, cutoff=RESTORE_POINT)
    )
    assert compacted.total() < len(read_tables(tangled)["students_log"])
    for as_of in (RESTORE_POINT, LATER_RESTORE_POINT, None):
        assert restore_rows(spark, target, as_of) == restore_rows(spark, tangled, as_of)
    assert rows(changelog.compact_log(spark, target, cutoff=RESTORE_POINT)) == compacted


def test_day_partitions_are_pruned_replaced_and_reused(spark, make_source, tmp_path):
    log = [
        (n, "INSERT", n, None, "Ana", 1, datetime(2025, 1, n, 23, 59))
        for n in (1, 2, 3)
    ]
    late_entry = (9, "INSERT", 9, None, "Ben", 1, datetime(2025, 1, 2))
    source = make_source(
        students_log=log,
        log_lines=[(1, "9|INSERT|9||Ben|1|02/01/25 00:00:00.000000000")],
    )
    v0, v1, v2, v3 = (f"{tmp_path}/{number}" for number in range(4))
    changelog.store_log_by_day(spark, source, v0)
    input_files = read_history(
        Catalog(spark, v0), until=datetime(2025, 1, 2)
    ).inputFiles()
    assert {local_path(file).parent.name for file in input_files} == {
        "log_day=2025-01-01",
        "log_day=2025-01-02",
    }

    changelog.import_log_lines(spark, [v0, source], v1)
    day = date(2025, 1, 2)
    rewritten = changelog.store_log_by_day(spark, v1, v2, first_day=day, last_day=day)
    assert_rows(rewritten.drop("log_day"), [*log, late_entry])
    old_parts, new_parts = (
        Catalog(spark, version).layout(LOG).parts for version in (v0, v2)
    )
    assert sorted(new_parts.values()) == sorted(old_parts.values())
    assert [new_parts[path] for path in new_parts.keys() - old_parts.keys()] == [
        "2025-01-02"
    ]

    trimmed = changelog.trim_log(spark, v2, v3, call_time=datetime(2025, 1, 2, 12))
    assert_rows(trimmed, [log[0], late_entry])
    assert len(Catalog(spark, v3).layout(LOG).parts.keys() & old_parts.keys()) == 1


def test_advance_snapshot_skips_partitions_before_snapshot(
    spark, make_source, tmp_path
):
    new_entry = (12, "DELETE", None, 20, "Ben", 3, datetime(2024, 9, 5))
    by_day = f"{tmp_path}/days"
    snapshot = f"{tmp_path}/snapshot"
    changelog.store_log_by_day(
        spark, make_source(students_log=[*LOG_WITH_GAPS[:6], new_entry]), by_day
    )
    restore.restore_as_of(spark, by_day, snapshot, datetime(2024, 9, 3))
    # Corrupt the earlier partition so that the job fails if it reads it.
    for file in local_path(by_day).glob("*/*/log_day=2024-09-01/*.parquet"):
        file.write_bytes(b"not parquet")
    assert_rows(restore.advance_snapshot(spark, snapshot), [(1, "Ana B", 1, True)])
    with pytest.raises(ValueError, match="cannot go back"):
        restore.advance_snapshot(spark, snapshot, moment=timestamp_at_minute(1))
    with pytest.raises(ValueError, match="not a complete snapshot"):
        restore.advance_snapshot(spark, by_day)


def test_each_snapshot_has_its_own_partition(spark, gappy, target):
    timestamps = [timestamp_at_minute(6), datetime(2020, 1, 1), datetime(2024, 9, 2)]
    snapshots = restore.monthly_student_snapshots(spark, gappy, target, timestamps)
    first_snapshot = snapshots.filter("snapshot_day = '2024-09-01'")
    assert_rows(first_snapshot.drop("snapshot_day"), AFTER_ENTRY_6)
    partitions = {local_path(file).parent.name for file in snapshots.inputFiles()}
    assert partitions == {"snapshot_day=2024-09-01", "snapshot_day=2024-09-02"}


def run_script(spark, version, initial_rows=()):
    """Run a job's exported SQL script in DuckDB and return the resulting student rows."""
    with connect_duckdb() as connection:
        connection.execute(
            "CREATE TABLE students (id BIGINT, name VARCHAR, group_id BIGINT)"
        )
        for row in initial_rows:
            connection.execute("INSERT INTO students VALUES (?, ?, ?)", row)
        connection.execute(read_text_files(Catalog(spark, version).folder("script")))
        return connection.execute("FROM students").fetchall()


def test_students_export_round_trips(spark, tangled, target):
    students.export_students_script(spark, tangled, target)
    assert_rows(Catalog(spark, tangled).read(STUDENTS), run_script(spark, target))


def test_redo_script_is_ordered_by_step_and_replays_log(spark, make_source, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source = make_source(students_log=LOG_WITH_GAPS[9::-1])
    steps = changelog.export_redo_script(session, source, target)
    script = read_text_files(Catalog(spark, target).folder("script"))
    assert script.splitlines() == [
        row.statement for row in steps.orderBy("step").collect()
    ]
    assert sorted(run_script(spark, target)) == sorted(AFTER_ENTRY_10)


def test_undo_script_matches_undo_job(spark, tangled, target):
    undo.export_undo_script(spark, tangled, target)
    stored = serial.flatten_table(serial.Registry(read_tables(tangled)).students)
    expected = [row[:3] for row in expected_rows(undo.undo_recent_changes, tangled)]
    assert sorted(run_script(spark, target, stored)) == sorted(expected)


def test_reinstating_mass_deleted_students_updates_counters_and_log(
    spark, make_source, target
):
    log = [
        (n, "DELETE", None, n, "Ana", 404 if n == 3 else 1, timestamp_at_minute(1))
        for n in range(12)
    ]
    source = make_source(
        students_log=[
            *log,
            (50, "DELETE", None, 50, "Left alone", 1, timestamp_at_minute(2)),
        ],
        students=[(5, "Successor", 1)],
        study_groups=[(1, "Oak", 1)],
    )
    outcomes = undo.reinstate_mass_deleted(
        spark, source, target, moment=timestamp_at_minute(1)
    )
    rejected = outcomes.filter("status != 'accepted'")
    assert_rows(
        rows(rejected, "id", "status"), [(3, "missing_group"), (5, "duplicate_id")]
    )
    reinstated = [(key, "Ana", 1) for key in range(12) if key not in (3, 5)]
    assert_rows(
        Catalog(spark, target).read(STUDENTS), [*reinstated, (5, "Successor", 1)]
    )
    assert_rows(Catalog(spark, target).read(GROUPS), [(1, "Oak", 11)])
    assert_rows(restore_rows(spark, target), reinstated)


@pytest.mark.parametrize("others", [0, 20_000])
def test_reinstating_skips_superseded_deletes_at_any_log_size(
    spark, make_source, others
):
    log = [
        (key, "DELETE", None, key, "Ana", 1, timestamp_at_minute(1))
        for key in (1, 2, 3)
    ]
    later = [
        ("INSERT", 1, None),
        ("DELETE", None, 1),
        ("INSERT", 2, None),
        ("UPDATE", 50, 2),
    ]
    later += [("UPDATE", 99, 99)] * others
    log += [
        (number, *entry, "Ana", 1, timestamp_at_minute(number))
        for number, entry in enumerate(later, 4)
    ]
    source = make_source(
        students_log=log, students=[(50, "Ana", 1)], study_groups=[(1, "Oak", 1)]
    )
    outcomes = undo.reinstate_mass_deleted(spark, source, moment=timestamp_at_minute(1))
    expected = [(1, "superseded"), (2, "superseded"), (3, "accepted")]
    assert_rows(rows(outcomes, "id", "status"), expected)


def test_registered_functions_are_callable_from_sql(spark, make_source):
    session = spark.newSession()
    source = make_source(mytable=[(1, 42), (2, None)], students_log=LOG_WITH_GAPS)
    sql_access.register_sql_functions(session, source)
    expected = {
        "value_parity()": "TRUE",
        "value_insert_statement(1)": "INSERT INTO MyTable (id, val) VALUES (1, 42);",
        "value_insert_statement(7)": "Error: ID 7 not found in MyTable.",
        "value_insert_statement(NULL)": "Error: ID  not found in MyTable.",
        "annual_compensation(5000, 10)": 66_000,
        "annual_compensation(-5000, 10)": None,
    }
    assert_rows(
        session.sql(f"SELECT {', '.join(expected)}"), [tuple(expected.values())]
    )
    snapshot = session.sql(
        "SELECT * FROM students_as_of('01/09/24 00:06:00.000000000')"
    )
    assert_rows(snapshot, AFTER_ENTRY_6)
    with pytest.raises(PySparkException, match="as a day-first time"):
        sql_access.call_sql_restore(
            session, source, "31/02/25 00:00:00.000000000"
        ).collect()
