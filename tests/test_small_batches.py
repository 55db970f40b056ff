"""Tests that micro-batch cost scales with the affected data and results are independent of arrival order."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.operators.history import restore_as_of
from rollbook.plans import students
from rollbook.sources.catalog import Catalog
from rollbook.steps.feeds import read_history
from rollbook.streaming import arrivals, changes, requests
from rollbook.streaming.runner import get_latest_version
from rollbook.tables import GROUPS, SEQUENCES, STUDENTS
from tests import datasets
from tests.datasets import (
    group_request,
    timestamp_at_minute,
    student_request,
    write_file,
)
from tests.expectations import expected_rows
from tests.support import assert_rows, rows, session_with, stop_at_commit, work_done

MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def deliver(inbox, table, records):
    write_file(inbox / f"{len(list(inbox.iterdir()))}.parquet", table, records)


def test_out_of_order_stream_matches_batch_load(
    spark, tangled, inbox, target, tmp_path, monkeypatch
):
    unordered_requests = datasets.generate_edge_case_tables(seed=1)["student_requests"]
    stop_at_commit(monkeypatch, "batch-000000002")
    for part in range(2):
        deliver(inbox, "student_requests", unordered_requests[part::3])
        requests.stream_load_students(spark, tangled, target, str(inbox))
    deliver(inbox, "student_requests", unordered_requests[2::3])
    with pytest.raises(StreamingQueryException, match="Stopped"):
        requests.stream_load_students(spark, tangled, target, str(inbox))
    accepted_df = requests.stream_load_students(spark, tangled, target, str(inbox))
    assert_rows(accepted_df, expected_rows(requests.stream_load_students, tangled))

    students.load_students(spark, tangled, f"{tmp_path}/at once")
    stream_version = get_latest_version(spark, target)
    batch_version = Catalog(spark, f"{tmp_path}/at once")
    for spec in (STUDENTS, GROUPS, SEQUENCES):
        assert rows(stream_version.read(spec)) == rows(batch_version.read(spec))
    assert rows(stream_version.report("quarantine")) == rows(
        batch_version.report("quarantine")
    )


def test_reorder_window_buffers_requests_and_outcomes_are_final(
    spark, make_source, inbox, target
):
    source = make_source(study_groups=[(1, "Oak", 0)])

    def submit_requests(request_nos, window=10):
        if request_nos:
            inserts = [
                student_request(request_no, "INSERT", None, "Ana", 1)
                for request_no in request_nos
            ]
            deliver(inbox, "student_requests", inserts)
        accepted_df = requests.stream_load_students(
            spark, source, target, str(inbox), window=window
        )
        return [
            request_no
            for _, request_no in sorted(
                rows(accepted_df, "id", "request_no").elements()
            )
        ]

    assert submit_requests([3, 18, 12]) == [3]
    # 15 and 16 are contiguous with the watermark (14), so they are not buffered. The second 18 is a duplicate.
    assert submit_requests([24, 9, 15, 16, 18]) == [3, 9, 12, 15, 16]
    assert submit_requests([17]) == [3, 9, 12, 15, 16, 17, 18]
    assert submit_requests([], window=0) == [3, 9, 12, 15, 16, 17, 18, 24]
    with pytest.raises(ValueError, match="window"):
        requests.stream_load_students(spark, source, window=5)


def test_late_request_reprocesses_only_subsequent_batches(
    spark, make_source, inbox, target
):
    source = make_source(study_groups=[(1, "Oak", 0)])
    for request in [
        (10, "INSERT", 1, "Ana", 1),
        (30, "UPDATE", 1, "Bea", 1),
        (20, "DELETE", 1),
    ]:
        deliver(inbox, "student_requests", [student_request(*request)])
        outcomes_df = requests.stream_apply_student_requests(
            spark, source, target, str(inbox)
        )
    expected_statuses = [(10, "applied"), (20, "applied"), (30, "not_found")]
    assert_rows(rows(outcomes_df, "request_no", "status"), expected_statuses)
    latest = get_latest_version(spark, target)
    assert latest.manifest["notes"][arrivals.BUILT_ON][0].endswith("batch-000000000")
    assert_rows(
        rows(read_history(latest), "seq", "action"), [(1, "INSERT"), (2, "DELETE")]
    )
    assert_rows(latest.read(GROUPS), [(1, "Oak", 0)])


@pytest.mark.parametrize("table", ["student_requests", "group_requests"])
def test_micro_batch_avoids_full_table_scan(spark, make_source, inbox, target, table):
    num_rows = 40_000
    session = session_with(spark, {MAX_RECORDS_PER_FILE_KEY: 2_000})
    source = make_source(
        students=[
            (key, "Ana", 1)
            for key in random.Random(2).sample(range(num_rows), num_rows)
        ],
        study_groups=[(key, f"Group {key}", 0) for key in range(num_rows)],
        id_sequences=[(num_rows, num_rows, 1)],
    )
    job, make_insert = {
        "student_requests": (
            requests.stream_load_students,
            lambda request_no, key, name: student_request(
                request_no, "INSERT", key, name, 7
            ),
        ),
        "group_requests": (
            requests.stream_load_groups,
            lambda request_no, key, name: group_request(
                request_no, "INSERT", key, name
            ),
        ),
    }[table]
    deliver(inbox, table, [make_insert(1, None, "First")])
    job(session, source, target, str(inbox))
    id_cases = [(2, None, "New"), (3, 777, "Stored id"), (4, num_rows, "Streamed id")]
    name_cases = [(5, None, "GROUP 777"), (6, None, "first")]
    deliver(inbox, table, [make_insert(*request) for request in id_cases + name_cases])
    with work_done(session) as metrics:
        accepted_df = job(session, source, target, str(inbox))
    expected_request_nos = [1, 2, 5, 6] if table == "student_requests" else [1, 2]
    assert_rows(
        rows(accepted_df, "request_no"),
        [(request_no,) for request_no in expected_request_nos],
    )
    assert metrics["read"] < num_rows / 4


def test_micro_batches_reuse_unmodified_files(spark, tmp_path, target):
    session = session_with(
        spark, {MAX_RECORDS_PER_FILE_KEY: 100, "spark.sql.shuffle.partitions": 1}
    )
    log_dir = tmp_path / "feed/students_log.parquet"
    initial_entries = [
        (key, "INSERT", key, None, "Ana", 1, timestamp_at_minute(0))
        for key in range(2_000)
    ]
    write_file(log_dir / "00.parquet", "students_log", initial_entries)
    for batch_id in range(1, 40):
        change = [
            ("DELETE", None, batch_id),
            ("UPDATE", 5_000 + batch_id, 700 + batch_id),
        ][batch_id % 2]
        entry = 2_000 + batch_id, *change, "Bea", 2, timestamp_at_minute(batch_id)
        write_file(log_dir / f"{batch_id:02d}.parquet", "students_log", [entry])
    current_df = changes.stream_current_students(
        session, str(log_dir.parent), target, files_per_batch=1
    )
    replayed_df = restore_as_of(read_history(Catalog(session, str(log_dir.parent))))
    assert rows(current_df.drop("log_id")) == rows(replayed_df)

    spec = changes.CURRENT_STUDENTS
    compacted_files = (
        Catalog(session, f"{target}/batch-000000016").layout(spec).first_keys
    )
    latest_files = get_latest_version(session, target).layout(spec).first_keys
    assert len(compacted_files) == 20
    assert len(compacted_files.keys() - latest_files.keys()) == 3
