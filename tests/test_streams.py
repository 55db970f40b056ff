"""Tests that streaming results are unaffected by arrival order, duplicates, batch boundaries or restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.operators.history import restore_as_of
from rollbook.plans import changelog, groups, students, values
from rollbook.plans.changelog_sql import VALID_CHANGES
from rollbook.sources import runs
from rollbook.sources.catalog import Catalog
from rollbook.steps.bookkeeping import read_sequences
from rollbook.steps.feeds import read_history
from rollbook.streaming import changes, requests
from rollbook.streaming.runner import get_latest_version
from rollbook.tables import GROUPS, LOG, STUDENTS, VALUES
from tests import datasets
from tests.datasets import group_request, write_file
from tests.expectations import expected_rows
from tests.support import (
    assert_rows,
    get_counter_drift,
    connect_duckdb,
    rows,
    stop_at_commit,
)


def run_with_restarts(monkeypatch, run_stream):
    """Stop the stream just before and just after its second batch commits, then run it to completion."""
    for committed in (False, True):
        stop_at_commit(monkeypatch, "batch-000000001", committed)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
    return run_stream()


def feed_in_three_files(spark, source, tmp_path, monkeypatch, job, table):
    """Stream a table out of order in three files; the last has duplicates and a very old mtime."""
    records = datasets.generate_edge_case_tables(seed=1)[table]
    feed_dir = tmp_path / "feed"

    def run_stream():
        return job(
            spark, [str(feed_dir), source], f"{tmp_path}/target", files_per_batch=1
        )

    for part in (0, 1):
        write_file(
            feed_dir / f"{table}.parquet/{part}.parquet", table, records[part::3]
        )
    run_with_restarts(monkeypatch, run_stream)
    write_file(
        feed_dir / f"{table}.parquet/2.parquet", table, records[2::3] + records[:40]
    )
    os.utime(feed_dir / f"{table}.parquet/2.parquet", (1_000, 1_000))
    return run_stream()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (changes.stream_current_students, "students_log"),
        (changes.stream_merge_students, "student_changes"),
        (changes.stream_hourly_changes, "student_changes"),
    ],
)
def test_handles_out_of_order_changes(
    spark, tangled, tmp_path, monkeypatch, job, table
):
    # With this limit, the second batch applies the patch to the table.
    monkeypatch.setattr(runs, "MAX_PATCHED_BATCHES", 1)
    result_df = feed_in_three_files(spark, tangled, tmp_path, monkeypatch, job, table)
    assert_rows(result_df, expected_rows(job, tangled))


def test_batch_publishes_only_changed_or_deleted_rows(spark, tmp_path, target):
    log_dir = tmp_path / "feed/students_log.parquet"
    for batch_id, entries in enumerate(
        [datasets.LOG_WITH_GAPS[:4], datasets.LOG_WITH_GAPS[4:6]]
    ):
        write_file(log_dir / f"{batch_id}.parquet", "students_log", entries)
        changes.stream_current_students(spark, str(log_dir.parent), target)
    second_batch_df = (
        get_latest_version(spark, target).report("changed").filter("batch = 1")
    )
    assert_rows(
        rows(second_batch_df, "id", "row.name"), [(2, None), (3, None), (20, "Ben")]
    )


def test_streaming_counters_match_batch_job(spark, tangled, tmp_path, monkeypatch):
    job = changes.stream_group_counts
    result_df = feed_in_three_files(
        spark, tangled, tmp_path, monkeypatch, job, "student_changes"
    )
    assert_rows(result_df, expected_rows(job, tangled))
    expected_groups = [
        row[:3] for row in expected_rows(groups.maintain_group_counts, tangled)
    ]
    assert_rows(
        get_latest_version(spark, f"{tmp_path}/target").read(GROUPS), expected_groups
    )


def test_each_valid_change_is_logged_once_with_new_id(
    spark, tangled, tmp_path, monkeypatch
):
    job = changes.stream_write_log
    result_df = feed_in_three_files(
        spark, tangled, tmp_path, monkeypatch, job, "student_changes"
    )
    with connect_duckdb(tangled) as connection:
        assert_rows(result_df.drop("id"), connection.sql(VALID_CHANGES).fetchall())
    existing_entries = rows(Catalog(spark, tangled).read(LOG))
    ids = [key for (key,) in rows(result_df, "id").elements()]
    assert len(set(ids)) == len(ids) and min(ids) > max(
        entry[0] for entry in existing_entries
    )
    log_df = get_latest_version(spark, f"{tmp_path}/target").read(LOG)
    assert rows(log_df) == existing_entries + rows(result_df.drop("change_no"))


def test_student_requests_keep_tables_consistent_across_restarts(
    spark, tangled, tmp_path, monkeypatch
):
    job = requests.stream_apply_student_requests
    target = f"{tmp_path}/target"
    changelog.catch_up_log(spark, tangled, f"{tmp_path}/start")
    source = [f"{tmp_path}/start", tangled]
    result_df = run_with_restarts(monkeypatch, lambda: job(spark, source, target))
    assert_rows(result_df, expected_rows(job, tangled))
    latest = get_latest_version(spark, target)
    expected_students = expected_rows(students.apply_student_requests, tangled)
    assert_rows(latest.read(STUDENTS), expected_students)
    assert_rows(restore_as_of(read_history(latest)), expected_students)
    assert get_counter_drift(latest) == get_counter_drift(Catalog(spark, tangled))


def test_parity_is_published_after_each_batch_despite_late_duplicates(
    spark, tangled, tmp_path, target
):
    records = sorted(
        datasets.generate_edge_case_tables(seed=1)["value_requests"],
        key=lambda row: row[0],
    )
    inbox = tmp_path / "inbox"
    for batch_id, batch in enumerate([records[:150], records[150:] + records[:60]]):
        write_file(inbox / f"{batch_id}.parquet", "value_requests", batch)
        balance_df = requests.stream_parity_balance(spark, tangled, target, str(inbox))
        latest = get_latest_version(spark, target)
        assert rows(balance_df.drop("row_count")) == rows(
            values.parity_balance(spark, latest.folders)
        )
    assert_rows(
        latest.read(VALUES), expected_rows(values.apply_value_requests, tangled)
    )


def test_stream_processes_late_requests_without_duplicate_ids(
    spark, make_source, tmp_path, target
):
    source, inbox = make_source(), tmp_path / "inbox"
    inbox.mkdir()
    assert_rows(requests.stream_load_groups(spark, source, target, str(inbox)), [])
    oak = group_request(5, "INSERT", name="Oak")
    second_batch = [
        oak,
        group_request(6, "INSERT", name="OAK"),
        group_request(2, "INSERT", name="Elm"),
    ]
    for batch_id, batch in enumerate([[oak, oak], second_batch]):
        write_file(inbox / f"{batch_id}.parquet", "group_requests", batch)
        accepted_df = requests.stream_load_groups(spark, source, target, str(inbox))
    assert_rows(accepted_df, [(2, 1, "Elm", 0), (5, 2, "Oak", 0)])
    latest = get_latest_version(spark, target)
    assert_rows(
        rows(latest.report("quarantine"), "id", "status"), [(3, "duplicate_name")]
    )
    assert read_sequences(latest)["next_group_id"] == 4
    with pytest.raises(FileExistsError, match="stream_load_groups"):
        requests.stream_load_students(spark, source, target)


def test_malformed_lines_are_quarantined_without_failing_import(
    spark, make_source, tmp_path, target
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # The two unnumbered lines and the truncated line are intentionally malformed.
    (inbox / "export.txt").write_text(
        "header\nnoise\n1\t7|INSERT|1||Ana|1|01/09/24 00:01:00.000000000\n2\t8|INSERT|2|\n"
    )
    imported_df = requests.stream_import_log_lines(
        spark, make_source(), target, str(inbox)
    )
    assert_rows(
        imported_df, [(7, "INSERT", 1, None, "Ana", 1, datasets.timestamp_at_minute(1))]
    )
    latest = get_latest_version(spark, target)
    assert rows(latest.read(LOG)) == rows(imported_df)
    assert_rows(
        rows(
            latest.report("quarantine").filter("status = 'malformed'"),
            "line_no",
            "line",
        ),
        [(None, "header"), (None, "noise"), (2, "8|INSERT|2|")],
    )


def test_next_run_ingests_rows_appended_to_source_table(spark, make_source, target):
    initial_requests = [
        group_request(5, "INSERT", name="Oak"),
        group_request(9, "INSERT", name="Elm"),
    ]
    new_requests = [
        group_request(7, "INSERT", name="Ash"),
        group_request(50, "INSERT", name="Yew"),
    ]
    source = make_source(group_requests=initial_requests)
    requests.stream_load_groups(spark, source, target, installments=1)
    write_file(
        f"{source}/group_requests.parquet",
        "group_requests",
        initial_requests + new_requests,
    )
    for _ in range(2):
        accepted_df = requests.stream_load_groups(spark, source, target, installments=1)
        assert_rows(
            rows(accepted_df, "request_no", "id"), [(5, 1), (7, 2), (9, 3), (50, 4)]
        )


def test_import_handles_reset_or_missing_line_numbers(
    spark, make_source, tmp_path, monkeypatch
):
    def make_line(key, name):
        return f"{key}|INSERT|{key}||{name}|1|01/09/24 00:01:00.000000000\n"

    monkeypatch.setattr(runs, "REPORT_FAN_IN", 2)
    source = make_source()
    inbox = tmp_path / "inbox"
    target = f"{tmp_path}/target"
    inbox.mkdir()
    for batch_files in (
        {"first": "1\t" + make_line(1, "Ana")},
        {"second": "1\t" + make_line(2, "Ben"), "copy": "1\t" + make_line(1, "Ana")},
        {
            "plain-b": make_line(3, "Late") + make_line(4, "Dee"),
            "plain-a": make_line(3, "Cy") + make_line(3, "Again"),
        },
    ):
        for name, text in batch_files.items():
            (inbox / name).write_text(text)
        imported_df = requests.stream_import_log_lines(
            spark, source, target, str(inbox)
        )
    expected_names = [(1, "Ana"), (2, "Ben"), (3, "Cy"), (4, "Dee")]
    assert_rows(rows(imported_df, "id", "student_name"), expected_names)
    latest = get_latest_version(spark, target)
    rejected = [
        (make_line(3, name).strip(), "duplicate_id") for name in ("Again", "Late")
    ]
    assert_rows(rows(latest.report("quarantine"), "line", "status"), rejected)
    assert {len(report["paths"]) for report in latest.manifest["reports"].values()} == {
        2
    }
