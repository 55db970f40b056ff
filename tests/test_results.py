"""Check the output of every deterministic job on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.plans import (
    audit,
    changelog,
    groups,
    history,
    registry_session,
    restore,
    students,
    values,
)
from rollbook.session import TASK_ROWS_KEY
from tests.datasets import write_tables
from tests.expectations import EXPECTED, expected_result
from tests.support import assert_rows, rows

# These jobs use a different code path when a key or cluster exceeds the per-task row limit.
SPLITTING_JOBS = [
    values.value_session_transcript,
    groups.load_groups,
    groups.apply_group_requests,
    students.update_students,
    students.apply_student_requests,
    registry_session.run_registry_session,
    changelog.mend_log,
    restore.replay_log_outcomes,
    history.student_versions,
    history.lookup_students_as_of,
    history.group_transfer_flows,
    history.trace_student_ids,
    history.linked_id_clusters,
    audit.audit_log_gaps,
    audit.audit_change_feed,
]

CASES = [(job, "split") for job in SPLITTING_JOBS]
CASES += [
    (job, tables) for tables in ("tangled", "sample", "empty") for job in EXPECTED
]


@pytest.fixture(scope="module")
def folders(sample, tangled, tmp_path_factory):
    empty_path = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(sample / "sf0.001"),
        "tangled": tangled,
        "split": tangled,
        "empty": empty_path,
    }


@pytest.fixture(scope="module")
def results(request, spark, cramped, folders):
    """Run the selected cases concurrently, since jobs on tiny tables are mostly idle."""

    def run_case(job, tables):
        session = spark.newSession()
        if tables == "split":
            session.conf.set(TASK_ROWS_KEY, cramped.conf.get(TASK_ROWS_KEY))
        result_df = job(session, folders[tables])
        return rows(result_df), result_df.dtypes

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_returns_expected_rows(results, folders, job, tables):
    actual, actual_dtypes = results[job, tables].result()
    expected, expected_dtypes = expected_result(job, folders[tables])
    assert_rows(actual, expected)
    assert expected_dtypes is None or actual_dtypes == expected_dtypes
    assert (
        expected or tables != "tangled"
    ), "the tangled tables give this job nothing to do"
