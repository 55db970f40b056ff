"""Tests for the tables and reports that jobs write in addition to their returned results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from rollbook.operators.history import restore_as_of
from rollbook.plans import (
    changelog,
    groups,
    registry_session,
    repair,
    restore,
    roster,
    sequences,
    students,
    undo,
    values,
)
from rollbook.plans.moments import MASS_UPDATE_AT
from rollbook.sources.catalog import Catalog
from rollbook.steps.bookkeeping import read_sequences
from rollbook.steps.feeds import read_history
from rollbook.tables import GROUPS, LOG, STUDENTS, VALUES
from tests import serial
from tests.datasets import group_request, read_tables, student_request
from tests.support import (
    assert_rows,
    get_counter_drift,
    local_path,
    rows,
    read_text_files,
)


@pytest.mark.parametrize(
    "job",
    [
        students.load_students,
        students.update_students,
        students.move_students_by_name,
        students.rehome_orphans,
        roster.upsert_roster,
    ],
)
def test_student_changes_update_group_counters(spark, tangled, target, job):
    job(spark, tangled, target)
    before = Catalog(spark, tangled)
    after = Catalog(spark, target)
    assert rows(after.read(GROUPS)) != rows(before.read(GROUPS))
    assert get_counter_drift(after) == get_counter_drift(before)
    assert max(rows(after.read(STUDENTS), "id").values()) == 1


@pytest.mark.parametrize(
    "job",
    [
        groups.recount_groups,
        groups.merge_duplicate_groups,
        students.delete_students_and_recount,
        undo.undo_recent_changes,
        restore.replay_log_outcomes,
        repair.repair_registry,
    ],
)
def test_recount_jobs_eliminate_counter_drift(spark, tangled, target, job):
    job(spark, tangled, target)
    assert set(get_counter_drift(Catalog(spark, target)).values()) == {0}


def test_initial_load_into_empty_tables(spark, make_source, target):
    names = ["Oak", "Elm", "Ash", "Yew", "Fir"]
    source = make_source(
        group_requests=[
            *(
                group_request(request_no, "INSERT", name=name)
                for request_no, name in enumerate(names)
            ),
            group_request(8, "INSERT", 133, "Counted", counter=100),
        ],
        student_requests=[
            student_request(request_no, "INSERT", name="Ana", group=group_id)
            for request_no, group_id in enumerate([1, 2, 1, 3, 2, 133], start=10)
        ],
    )
    result_df = students.load_groups_then_students(spark, source, target)
    assert_rows(
        rows(result_df, "id", "c_val"), [(1, 2), (2, 2), (3, 1), (4, 0), (5, 0)]
    )
    version = Catalog(spark, target)
    group_load = Catalog(spark, f"{target}/group_load")
    assert_rows(rows(version.read(STUDENTS), "id"), [(key,) for key in range(1, 6)])
    assert_rows(rows(group_load.report("quarantine"), "id", "code"), [(133, -20002)])
    assert_rows(
        rows(version.report("quarantine"), "id", "status"), [(6, "missing_group")]
    )
    assert list(read_sequences(version).values()) == [7, 6, 1]


def test_student_requests_keep_log_counters_and_sequence_consistent(
    spark, tangled, tmp_path
):
    changelog.catch_up_log(spark, tangled, f"{tmp_path}/1")
    students_df = students.apply_student_requests(
        spark, [f"{tmp_path}/1", tangled], f"{tmp_path}/2"
    )
    before = Catalog(spark, f"{tmp_path}/1")
    after = Catalog(spark, f"{tmp_path}/2")
    input_tables = read_tables(tangled)
    outcomes = list(serial.stream_apply_student_requests(input_tables))

    assert_rows(
        rows(after.report("outcomes"), "request_no", "action", "id", "status"), outcomes
    )
    assert rows(restore_as_of(read_history(after))) == rows(students_df)
    logged_count = after.read(LOG).count() - before.read(LOG).count()
    assert logged_count == sum(status == "applied" for *_, status in outcomes)
    assert get_counter_drift(after) == get_counter_drift(before)
    inserts = serial.filter_and_sort_requests(
        input_tables["student_requests"], "INSERT"
    )
    generated_id_count = sum(request["id"] is None for request in inserts)
    assert read_sequences(after) == read_sequences(before) | {
        "next_student_id": 25 + generated_id_count
    }


def test_session_tables_match_serial_execution(spark, tangled, tmp_path):
    changelog.catch_up_log(spark, tangled, f"{tmp_path}/1")
    registry_session.run_registry_session(
        spark,
        [f"{tmp_path}/1", tangled],
        f"{tmp_path}/2",
        logged_at=datetime(2025, 6, 1),
    )
    after = Catalog(spark, f"{tmp_path}/2")
    registry, _ = serial.simulate_session(read_tables(tangled))
    sizes = registry.sizes()
    assert_rows(after.read(STUDENTS), serial.flatten_table(registry.students))
    expected_groups = [
        (key, name, sizes[key])
        for key, name, _ in serial.flatten_table(registry.groups)
    ]
    assert_rows(after.read(GROUPS), expected_groups)
    assert_rows(
        restore_as_of(read_history(after)), serial.flatten_table(registry.students)
    )
    assert registry.next.items() <= read_sequences(after).items()
    new_entries_df = (
        after.read(LOG)
        .exceptAll(Catalog(spark, f"{tmp_path}/1").read(LOG))
        .orderBy("id")
    )
    assert new_entries_df.drop("id", "action_date").collect() == registry.log


def test_registry_repair_matches_log_replay_and_is_idempotent(spark, tangled, target):
    repair.repair_registry(spark, tangled, target)
    repair.repair_registry(spark, target, f"{target}2")
    first_run = Catalog(spark, target)
    second_run = Catalog(spark, f"{target}2")
    assert rows(restore_as_of(read_history(first_run))) == rows(
        first_run.read(STUDENTS)
    )
    assert all(
        rows(first_run.read(spec)) == rows(second_run.read(spec))
        for spec in (STUDENTS, GROUPS, LOG)
    )
    for spec, report in ((STUDENTS, "removed_orphans"), (GROUPS, "merged_groups")):
        output_ids = rows(first_run.read(spec), "id") + rows(
            first_run.report(report), "id"
        )
        assert output_ids == rows(Catalog(spark, tangled).read(spec), "id")


def test_revert_mass_update_keeps_counters_and_log_consistent(spark, tangled, target):
    outcomes_df = undo.revert_mass_update(spark, tangled, target, moment=MASS_UPDATE_AT)
    assert rows(outcomes_df, "status").keys() == {
        ("reverted",),
        ("refused",),
        ("superseded",),
    }
    reverted = rows(outcomes_df.filter("status = 'reverted'").drop("status"))
    before = Catalog(spark, tangled)
    after = Catalog(spark, target)
    assert rows(after.read(STUDENTS)) - rows(before.read(STUDENTS)) == reverted
    assert rows(restore_as_of(read_history(after))) >= reverted
    assert get_counter_drift(after) == get_counter_drift(before)


def test_session_cascade_delete_respects_earlier_moves(spark, make_source, target):
    source = make_source(
        study_groups=[(1, "Oak", 2), (2, "Elm", 1)],
        students=[(10, "Ana", 1), (11, "Ben", 1), (12, "Cy", 2)],
        student_requests=[
            student_request(1, "MOVE", name="Ana", group=2),
            student_request(2, "MOVE", name="Cy", group=1),
            student_request(4, "INSERT", 11, "Dee", 2),
            student_request(5, "UPDATE", 12, "Cy", 2),
        ],
        group_requests=[
            group_request(3, "DELETE", 1),
            group_request(6, "UPDATE", 2, "Oak", 1),
        ],
    )
    outcomes_df = registry_session.run_registry_session(spark, source, target)
    assert_rows(
        rows(outcomes_df, "request_no", "students"),
        [(1, 1), (2, 1), (3, 2), (4, 1), (5, 0), (6, 0)],
    )
    assert_rows(Catalog(spark, target).read(STUDENTS), [(10, "Ana", 1), (11, "Dee", 1)])
    assert_rows(Catalog(spark, target).read(GROUPS), [(1, "Oak", 2)])
    log_df = (
        Catalog(spark, target).read(LOG).orderBy("id").filter("student_name = 'Cy'")
    )
    assert log_df.select("action", "group_id").collect() == [
        ("UPDATE", 1),
        ("DELETE", 1),
    ]


def test_delete_groups_with_and_without_cascade(spark, tangled, tmp_path):
    outcomes_df = groups.delete_groups_keep_students(spark, tangled, f"{tmp_path}/kept")
    groups.cascade_delete_groups(spark, tangled, f"{tmp_path}/cascaded")
    no_cascade = Catalog(spark, f"{tmp_path}/kept")
    with_cascade = Catalog(spark, f"{tmp_path}/cascaded")
    removed = rows(with_cascade.report("removed_students"))
    assert rows(no_cascade.read(GROUPS)) == rows(with_cascade.read(GROUPS))
    assert no_cascade.layout(STUDENTS) == Catalog(spark, tangled).layout(STUDENTS)
    assert rows(with_cascade.read(STUDENTS)) + removed == rows(
        no_cascade.read(STUDENTS)
    )
    assert sum(row.orphaned for row in outcomes_df.collect()) == removed.total() > 0


def test_renumbering_applies_only_when_conflict_free(spark, make_source, tmp_path):
    student_rows = [(1, "Ana", 1), (2, "Ben", 1)]
    swap_requests = [
        student_request(key, "UPDATE", key, name, key, 3 - key)
        for key, name, _ in student_rows
    ]
    group_rows = [(1, "A", 9), (2, "B", 4)]
    for name, requests, expected_students, conflict_count in (
        ("swap", swap_requests, [(2, "Ana", 1), (1, "Ben", 2)], 0),
        ("clash", swap_requests[:1], student_rows, 2),
    ):
        source = make_source(
            students=student_rows, student_requests=requests, study_groups=group_rows
        )
        students.renumber_students(spark, source, f"{tmp_path}/{name}")
        version = Catalog(spark, f"{tmp_path}/{name}")
        assert_rows(version.read(STUDENTS), expected_students)
        assert version.report("conflicts").count() == conflict_count
        assert get_counter_drift(version) == {1: 7, 2: 4}


def test_ingestion_jobs_are_idempotent(spark, tangled, tmp_path):
    for job in (
        roster.upsert_roster,
        students.merge_student_changes,
        changelog.import_log_lines,
    ):
        first_dir = f"{tmp_path}/{job.__name__}1"
        second_dir = f"{tmp_path}/{job.__name__}2"
        job(spark, tangled, first_dir)
        job(spark, [first_dir, tangled], second_dir)
        for spec in (STUDENTS, GROUPS, LOG):
            assert rows(Catalog(spark, second_dir).read(spec)) == rows(
                Catalog(spark, first_dir).read(spec)
            )


def test_value_table_matches_reported_outcomes(spark, tangled, tmp_path):
    existing = {row["id"]: row["val"] for row in read_tables(tangled)["mytable"]}

    def run_job(job, status, column):
        outcomes_df = job(spark, tangled, f"{tmp_path}/{status}").filter(
            f"status = '{status}'"
        )
        values_df = Catalog(spark, f"{tmp_path}/{status}").read(VALUES)
        return values_df, {row.id: row[column] for row in outcomes_df.collect()}

    values_df, inserted = run_job(values.insert_values, "inserted", "val")
    assert_rows(values_df, [*existing.items(), *inserted.items()])
    values_df, updated = run_job(values.update_values, "updated", "final_val")
    assert_rows(values_df, (existing | updated).items())
    values_df, deleted = run_job(values.delete_values, "deleted", "deleted_val")
    assert_rows(values_df, existing.items() - deleted.items())


def test_conditions_and_assignments_are_configurable(spark, make_source):
    source = make_source(mytable=[(1, 3), (2, 9), (3, None)])
    updated_df = values.update_values_where(
        spark, source, condition="val > 5", assignments={"val": "val / 2"}
    )
    assert_rows(
        updated_df, [(1, 3, False), (2, Decimal("4.5"), True), (3, None, False)]
    )
    assert_rows(values.delete_values_where(spark, source, condition="id > 1"), [(1, 3)])
    assert_rows(values.delete_values_where(spark, source), [])
    with pytest.raises(ValueError, match="cannot assign the key"):
        values.update_values_where(
            spark, source, condition="true", assignments={"id": "1"}
        )


def test_fill_random_values_advances_id_sequence(spark, tangled, target):
    assert (
        values.fill_random_values(spark, tangled, target, rows=50, seed=3).count() == 50
    )
    assert read_sequences(Catalog(spark, target))["next_mytable_id"] == 51


def test_advance_sequences_prevents_id_collisions(spark, tangled, target):
    sequences.advance_sequences(spark, tangled, target)
    assert sequences.sequence_clash_report(spark, target).isEmpty()


def test_only_found_rows_are_exported(spark, tangled, target):
    outcomes = values.export_requested_inserts(spark, tangled, target).collect()
    lines = read_text_files(Catalog(spark, target).folder("script")).splitlines()
    assert Counter(lines) == Counter(
        outcome.statement for outcome in outcomes if outcome.found
    )


def test_every_value_request_is_processed_or_reported_as_unprocessed(
    spark, tangled, target
):
    values.apply_value_requests(spark, tangled, target)
    version = Catalog(spark, target)
    outcomes_df = version.report("outcomes")
    unprocessed_df = version.report("set_aside")
    requests = serial.filter_and_sort_requests(read_tables(tangled)["value_requests"])
    assert_rows(
        rows(outcomes_df, "request_no", "action")
        + rows(unprocessed_df, "request_no", "action"),
        [(request["request_no"], request["action"]) for request in requests],
    )
    for action, status in rows(unprocessed_df, "action", "status"):
        assert action not in serial.WRITE_ACTIONS
        assert status == ("skipped" if action == "EXPORT" else "unknown_action")


def test_every_change_is_logged_to_daily_partition_or_quarantined(
    spark, tangled, target
):
    entries_df = changelog.write_students_log(spark, tangled, target)
    before = Catalog(spark, tangled)
    after = Catalog(spark, target)
    assert rows(after.read(LOG)) == rows(before.read(LOG)) + rows(entries_df)
    change_nos = {row["change_no"] for row in read_tables(tangled)["student_changes"]}
    assert entries_df.count() + after.report("quarantine").count() == len(change_nos)
    added_paths = after.layout(LOG).parts.keys() - before.layout(LOG).parts.keys()
    expected_partitions = {
        f"log_day={row.action_date.date()}" for row in entries_df.collect()
    }
    assert {local_path(path).name for path in added_paths} == expected_partitions


def test_every_line_is_imported_or_quarantined_with_raw_text(spark, tangled, target):
    outcomes = changelog.import_log_lines(spark, tangled, target).collect()
    before = Catalog(spark, tangled)
    after = Catalog(spark, target)
    raw_lines = {
        row["line_no"]: row["line"] for row in read_tables(tangled)["log_lines"]
    }
    accepted = [tuple(row)[2:] for row in outcomes if row.status == "accepted"]
    assert_rows(rows(after.read(LOG)) - rows(before.read(LOG)), accepted)
    assert_rows(
        after.report("quarantine"),
        [
            (line_no, raw_lines[line_no], status)
            for line_no, status, *_ in outcomes
            if status != "accepted"
        ],
    )
