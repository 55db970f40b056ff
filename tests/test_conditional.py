"""Conditional updates and deletes enforce constraints and keep counters and the log consistent."""

import pytest

from rollbook.operators.history import restore_as_of
from rollbook.plans.conditional import delete_registry_where, update_registry_where
from rollbook.sources.catalog import Catalog
from rollbook.steps.feeds import read_history
from rollbook.tables import GROUPS, STUDENTS
from tests.datasets import timestamp_at_minute
from tests.support import assert_rows, get_counter_drift, rows

STORED_STUDENTS = [(1, "Ana", 1), (2, "Ben", 1), (3, "Cy", 2)]


@pytest.fixture
def source(make_source):
    return make_source(
        students=STORED_STUDENTS,
        study_groups=[(1, "Oak", 2), (2, "Elm", 1), (3, "Ash", 0)],
        students_log=[
            (key, "INSERT", key, None, *row, timestamp_at_minute(key))
            for key, *row in STORED_STUDENTS
        ],
    )


def assert_tables_consistent(catalog, expected_students):
    assert_rows(catalog.read(STUDENTS), expected_students)
    assert_rows(restore_as_of(read_history(catalog)), expected_students)
    assert set(get_counter_drift(catalog).values()) <= {0}


def test_each_update_statement_is_atomic(spark, source, target):
    statements = [
        {
            "table": "students",
            "where": "name RLIKE '^.{2}$'",
            "set": {"name": "'Cyril'"},
        },
        {"table": "students", "set": {"group_id": "group_id + 2"}},
        {
            "table": "students",
            "where": "id < 3",
            "set": {"id": "3 - id", "group_id": "id + 1"},
        },
        {"table": "students", "where": "id = 1", "set": {"id": "3"}},
        {"table": "students", "set": {"id": "nullif(id, 2)"}},
        {"table": "study_groups", "where": "id = 2", "set": {"name": "'OAK'"}},
        {"table": "study_groups", "where": "id < 3", "set": {"id": "id + 10"}},
        {"table": "students", "set": {"id": "id + 1"}},
    ]
    for _ in range(2):
        update_registry_where(spark, source, target, statements=statements)
    catalog = Catalog(spark, target)
    assert_tables_consistent(catalog, [(3, "Ana", 2), (2, "Ben", 3), (4, "Cyril", 2)])
    applied = catalog.report("outcomes").filter("status = 'applied'")
    assert_rows(rows(applied, "statement", "matched"), [(1, 1), (3, 2), (8, 3)])
    assert_rows(
        rows(catalog.report("quarantine"), "statement", "old_id", "status"),
        [
            (2, 3, "missing_group"),
            (4, 1, "duplicate_id"),
            (5, 2, "null_id"),
            (6, 2, "duplicate_name"),
            (7, 2, "has_students"),
        ],
    )


def test_deletes_cascade_and_skip_rows_with_null_predicate(spark, source, target):
    statements = [
        {"table": "students", "where": "nullif(id, 1) < 3"},
        {"table": "study_groups", "where": "name = 'Elm'"},
        {"table": "students"},
    ]
    delete_registry_where(spark, source, target, statements=statements)
    catalog = Catalog(spark, target)
    assert_tables_consistent(catalog, [])
    assert_rows(catalog.read(GROUPS), [(1, "Oak", 0), (3, "Ash", 0)])
    assert_rows(catalog.report("outcomes"), [(1, 1, 0), (2, 1, 1), (3, 1, 0)])


def test_delete_rejects_misspelled_where_key(spark, source):
    with pytest.raises(ValueError, match="wher"):
        delete_registry_where(
            spark, source, statements=[{"table": "students", "wher": "id = 1"}]
        )
