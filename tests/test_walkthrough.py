"""End-to-end tests of two user workflows, where each job reads the previous job's output version."""

from itertools import count

import pytest

from rollbook.plans import audit, changelog, groups, restore, students, values
from rollbook.sources.catalog import Catalog
from rollbook.tables import GROUPS, STUDENTS, VALUES
from tests.datasets import SENT_AT, group_request, student_request, write_file
from tests.support import assert_rows, rows


class JobDriver:
    """Submits requests to a sequence of jobs, starting from empty tables."""

    def __init__(self, spark, source, folder):
        self._spark = spark
        self._folder = folder
        self._steps = count()
        self.version = source

    def run(self, job, table=None, requests=(), **options):
        step_dir = self._folder / str(next(self._steps))
        if table:
            write_file(step_dir / f"inbox/{table}.parquet", table, requests)
        source, self.version = [
            f"{step_dir}/inbox",
            self.version,
        ], f"{step_dir}/version"
        return job(self._spark, source, self.version, **options)

    def read(self, spec):
        return Catalog(self._spark, self.version).read(spec)


@pytest.fixture
def desk(spark, make_source, tmp_path):
    return JobDriver(spark, make_source(), tmp_path)


def test_value_table_crud_workflow(desk):
    def submit_request(job, action, key, value, result_col="message"):
        return desk.run(
            job, "value_requests", [(1, action, key, value, SENT_AT)]
        ).first()[result_col]

    assert desk.run(values.fill_random_values).count() == 10_000
    assert (
        submit_request(values.insert_values, "INSERT", None, 1234)
        == "Inserted: val = 1234"
    )
    assert (
        submit_request(values.update_values, "UPDATE", 1, 9999)
        == "Updated: ID = 1, new val = 9999"
    )
    statement = submit_request(
        values.export_requested_inserts, "EXPORT", 1, None, "statement"
    )
    assert statement == "INSERT INTO MyTable (id, val) VALUES (1, 9999);"
    assert submit_request(values.delete_values, "DELETE", 1, None) == "Deleted: ID = 1"
    assert (
        submit_request(values.delete_values, "DELETE", 1, None)
        == "Error: ID 1 not found."
    )
    assert_rows(desk.read(VALUES).filter("id IN (1, 10001)"), [(10_001, 1234)])


def test_enroll_rename_restore_and_delete_workflow(spark, desk):
    new_groups = [
        group_request(1, "INSERT", name="Oak", counter=100),
        group_request(2, "INSERT", name="Oak"),
        group_request(3, "INSERT", 1001, "Elm", counter=0),
        group_request(4, "INSERT", 1001, "Ash"),
        group_request(5, "INSERT", name="OAK"),
    ]
    assert_rows(
        rows(
            desk.run(groups.load_groups, "group_requests", new_groups),
            "id",
            "code",
            "message",
        ),
        [
            (1, -20002, "c_val must be 0 upon insertion"),
            (2, None, None),
            (1001, None, None),
            (1001, -20001, "group_id must be unique"),
            (3, -20001, "group_name must be unique"),
        ],
    )
    new_students = [
        student_request(request_no, "INSERT", name=name, group=group_id)
        for request_no, (name, group_id) in enumerate(
            [("Ana", 2), ("Ben", 1001), ("Cy", 1)]
        )
    ]
    outcomes_df = desk.run(students.load_students, "student_requests", new_students)
    assert rows(outcomes_df, "id", "message")[3, "Exception: group_id does not exist"]
    desk.run(changelog.catch_up_log, logged_at="2025-02-01")

    edits = [
        student_request(1, "UPDATE", 1, "Ana B", 1001),
        student_request(2, "DELETE", 2),
    ]
    desk.run(
        students.apply_student_requests,
        "student_requests",
        edits,
        logged_at="2025-03-01",
    )
    assert_rows(desk.read(GROUPS), [(2, "Oak", 0), (1001, "Elm", 1)])

    desk.run(restore.restore_students, moment="08/02/25 17:08:39.726561000")
    assert_rows(desk.read(STUDENTS), [(1, "Ana", 2), (2, "Ben", 1001)])
    assert_rows(desk.read(GROUPS), [(2, "Oak", 1), (1001, "Elm", 1)])
    desk.run(restore.restore_students, moment="09/03/25 11:53:43.473423000")
    assert_rows(desk.read(STUDENTS), [(1, "Ana B", 1001)])

    delete_requests = [group_request(1, "DELETE", 1001)]
    desk.run(groups.delete_groups_keep_students, "group_requests", delete_requests)
    assert_rows(rows(audit.find_orphan_students(spark, desk.version), "id"), [(1,)])
    desk.run(students.rehome_orphans)
    assert_rows(desk.read(STUDENTS), [(1, "Ana B", 2)])
    assert_rows(desk.read(GROUPS), [(2, "Oak", 1)])
