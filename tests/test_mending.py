"""A repaired log must pass strict replay and preserve the original log's point-in-time states."""

import pytest

from rollbook.operators.history import restore_as_of
from rollbook.operators.replay import replay_log
from rollbook.plans import changelog
from rollbook.sources.catalog import Catalog
from rollbook.steps.feeds import read_history
from rollbook.tables import STUDENTS
from tests.datasets import EDGE_TIMES, timestamp_at_minute
from tests.support import assert_rows, rows, work_done

# Deliberately corrupt log: each entry is paired with the defect expected in the report, if any.
CORRUPT_ENTRIES = [
    (("INSERT", 1, None, "Ana", 1), None),
    (("INSERT", 2, 9, "Ben", 1), ("stray_id", False)),
    (("UPDATE", 1, 2, "Ben", 7), ("occupied_id", False)),
    (("UPDATE", 3, 3, "Cy", 1), ("absent_row", False)),
    (("DELETE", None, 2, "Ben", 8), ("absent_row", True)),
    (("DELETE", None, 1, "Ana", 1), ("stale_row", False)),
    (("UPDATE", None, 3, "Dee", 9), ("null_id", False)),
    (("UPSERT", 4, None, "Eve", 1), ("unknown_action", True)),
]


@pytest.fixture
def damaged(make_source):
    log = [
        (10 * index, *entry, timestamp_at_minute(1))
        for index, (entry, _) in enumerate(CORRUPT_ENTRIES)
    ]
    return make_source(students_log=log, study_groups=[(1, "Oak", 0)])


def test_repairs_and_reports_each_corruption_type(spark, damaged, target):
    expected_log = [
        (0, 1, "INSERT", 1, None, "Ana", 1),
        (10, 2, "INSERT", 2, None, "Ben", 1),
        (20, 3, "DELETE", None, 1, "Ana", 1),
        (20, 4, "UPDATE", 1, 2, "Ben", 7),
        (30, 5, "INSERT", 3, None, "Cy", 1),
        (50, 6, "DELETE", None, 1, "Ben", 7),
        (60, 7, "DELETE", None, 3, "Cy", 1),
    ]
    assert_rows(
        changelog.mend_log(spark, damaged, target).drop("action_date"), expected_log
    )
    target_catalog = Catalog(spark, target)
    expected_report = [(*entry, *reason) for entry, reason in CORRUPT_ENTRIES if reason]
    assert_rows(
        target_catalog.report("mended").drop("id", "action_date"), expected_report
    )
    assert_rows(
        target_catalog.report("missing_groups"), [(7, 1, timestamp_at_minute(1))]
    )


def test_repair_preserves_history_and_is_idempotent(spark, tangled, tmp_path):
    first_repair_df = changelog.mend_log(spark, tangled, f"{tmp_path}/1")
    before_df, after_df = (
        read_history(Catalog(spark, path)) for path in (tangled, f"{tmp_path}/1")
    )
    for as_of in EDGE_TIMES[::2]:
        assert rows(restore_as_of(after_df, as_of)) == rows(
            restore_as_of(before_df, as_of)
        )
    assert replay_log(after_df, STUDENTS).skipped.isEmpty()

    second_repair_df = changelog.mend_log(spark, f"{tmp_path}/1", f"{tmp_path}/2")
    assert rows(second_repair_df.drop("source_log_id")) == rows(
        first_repair_df.drop("source_log_id")
    )
    assert Catalog(spark, f"{tmp_path}/2").report("mended").isEmpty()


def test_key_changes_are_joined_once_for_log_and_report(spark, make_source, target):
    entries = [("INSERT", key, None, "Ana", 1) for key in range(1_900)]
    entries += [("UPDATE", key + 1_850, key, "Ben", 1) for key in range(100)]
    log = [
        (log_id, *entry, timestamp_at_minute(1)) for log_id, entry in enumerate(entries)
    ]
    source = make_source(students_log=log, study_groups=[(1, "Oak", 0)])
    with work_done(spark) as metrics:
        repaired_df = changelog.mend_log(spark, source, target)
    assert repaired_df.count() == len(log) + 50
    assert metrics["read"] < 16 * len(log)


def test_repairs_log_with_nulls_and_duplicate_entry_ids(spark, make_source, target):
    # Synthetic data: a stored log would not contain these nulls and duplicate ids.
    log = [
        (1, "INSERT", 1, None, None, None, None),
        (2, "INSERT", 2, None, "", 1, timestamp_at_minute(1)),
        (2, "INSERT", 3, None, "Cy", 1, timestamp_at_minute(1)),
        (3, "UPDATE", 1, 2, None, None, timestamp_at_minute(2)),
        *[(4, "DELETE", None, 3, "Cy", 1, timestamp_at_minute(3))] * 2,
        (5, "UPDATE", 1, 9, "Dee", 1, timestamp_at_minute(4)),
        (6, "INSERT", None, None, "Eve", 1, timestamp_at_minute(5)),
        (None, None, None, None, None, None, None),
    ]
    expected_log = [
        *log[:3],
        (3, "DELETE", None, 1, None, None, timestamp_at_minute(2)),
        *log[3:5],
        (5, "DELETE", None, 1, None, None, timestamp_at_minute(4)),
        (5, "INSERT", 1, None, "Dee", 1, timestamp_at_minute(4)),
    ]
    assert_rows(
        changelog.mend_log(spark, make_source(students_log=log), target).drop("id"),
        expected_log,
    )
    expected_reasons = [
        (3, "occupied_id"),
        (4, "absent_row"),
        (5, "absent_row"),
        (6, "null_id"),
    ]
    actual_reasons = rows(Catalog(spark, target).report("mended"), "id", "reason")
    assert_rows(actual_reasons, [*expected_reasons, (None, "unknown_action")])


def test_empty_log_produces_empty_output(spark, make_source, target):
    assert changelog.mend_log(spark, make_source(), target).isEmpty()
    assert Catalog(spark, target).report("mended").isEmpty()


def test_log_that_fails_replay_is_not_published(spark, damaged, target, monkeypatch):
    original_repair = changelog.mended_changes
    monkeypatch.setattr(
        changelog, "mended_changes", lambda df: original_repair(df).filter("step = 1")
    )
    with pytest.raises(RuntimeError, match="would not replay"):
        changelog.mend_log(spark, damaged, target)
    assert not Catalog(spark, target).manifest
