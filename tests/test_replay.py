"""Strict replay uses growing day batches, stops at the first conflict and never copies the log."""

import random
from datetime import datetime, timedelta

import pytest

from rollbook.operators import replay
from rollbook.plans import changelog, restore
from rollbook.session import TASK_ROWS_KEY
from rollbook.sources.catalog import Catalog
from rollbook.steps.feeds import log_to_changes, replay_history
from rollbook.tables import GROUPS, LOG, STUDENTS
from tests import serial
from tests.datasets import read_tables
from tests.support import (
    assert_rows,
    make_df,
    local_path,
    rows,
    scratch_sizes,
    session_with,
    work_done,
)

DAYS, PER_DAY = 8, 250
ONE_GROUP = [(1, "Oak", 0)]


def make_log_with_gaps(conflict_at=None):
    """Build a log with reused ids, changes to missing rows and an optional duplicate-key insert."""
    rng, active_ids, log = random.Random(8), set(), []
    for log_id in range(DAYS * PER_DAY):
        key, action_draw = rng.randrange(60), rng.random()
        free_id = min(set(range(200)) - active_ids)
        if log_id == conflict_at:
            change = "INSERT", min(active_ids), None
        elif action_draw < 0.06 or not active_ids:
            change = "INSERT", free_id, None
            active_ids.add(free_id)
        elif action_draw < 0.12:
            change = "DELETE", None, key
            active_ids.discard(key)
        elif action_draw < 0.15:
            change = "UPDATE", free_id, key
            active_ids = (
                active_ids - {key} | {free_id} if key in active_ids else active_ids
            )
        else:
            change = "UPDATE", *[rng.choice(sorted(active_ids))] * 2
        timestamp = datetime(2024, 9, 1) + timedelta(days=log_id // PER_DAY)
        log.append((log_id, *change, f"s{log_id}", 1, timestamp))
    return log


@pytest.fixture
def daily(spark):
    """Return a session in which the first replay batch covers one day."""
    return session_with(spark, {TASK_ROWS_KEY: PER_DAY})


@pytest.fixture
def tried(monkeypatch):
    """Record the changes DataFrame of each replayed batch."""
    batch_dfs, original_replay = [], replay._replay

    def replay_spy(initial_state, changes_df, *args):
        batch_dfs.append(changes_df)
        return original_replay(initial_state, changes_df, *args)

    monkeypatch.setattr(replay, "_replay", replay_spy)
    return batch_dfs


def test_conflict_on_first_day_replays_only_that_day(daily, make_source, tried):
    source = make_source(
        students_log=make_log_with_gaps(conflict_at=200), study_groups=ONE_GROUP
    )
    ((key, timestamp, *details),) = serial.restore_first_conflict(read_tables(source))
    with scratch_sizes(daily) as rows_written:
        conflict_df = replay_history(Catalog(daily, source)).first_conflict()
        assert_rows(conflict_df, [(timestamp, key, *details)])
    assert [batch_df.count() for batch_df in tried] == [PER_DAY]
    assert 0 < sum(rows_written) < PER_DAY


def test_batches_double_in_size_and_read_only_their_partitions(
    daily, make_source, tmp_path, tried
):
    source = make_source(students_log=make_log_with_gaps(), study_groups=ONE_GROUP)
    changelog.store_log_by_day(daily, source, f"{tmp_path}/days")
    expected = serial.restore_students(read_tables(source), until=datetime(2025, 1, 1))
    assert_rows(restore.restore_students(daily, f"{tmp_path}/days"), expected)
    partitions_read = [
        {local_path(file).parent for file in batch_df.inputFiles()}
        for batch_df in tried
    ]
    assert list(map(len, partitions_read)) == [1, 1, 2, 4]
    assert [batch_df.count() // PER_DAY for batch_df in tried] == [1, 1, 2, 4]


def test_later_conflict_is_detected_using_state_from_previous_batches(
    daily, make_source, target, tried
):
    source = make_source(
        students_log=make_log_with_gaps(2 * PER_DAY + 99), study_groups=ONE_GROUP
    )
    expected = serial.restore_until_conflict(read_tables(source))
    assert_rows(restore.restore_until_conflict(daily, source, target), expected)
    target_catalog = Catalog(daily, target)
    assert_rows(
        target_catalog.report("conflict"),
        serial.restore_first_conflict(read_tables(source)),
    )
    assert_rows(target_catalog.read(GROUPS), [(1, "Oak", len(expected))])
    assert len(tried) == 3


@pytest.mark.parametrize("days, sizes", [(16, [1, 1, 2, 12]), (1600, [100, 1500])])
def test_batch_count_does_not_grow_with_log_length(daily, days, sizes):
    changes_df = daily.range(days * PER_DAY).selectExpr(
        f"CAST(date_add(DATE'2020-01-01', int(id div {PER_DAY})) AS timestamp_ntz) AS at"
    )
    batches = list(replay._split_into_day_batches(changes_df))
    assert [batch.size / PER_DAY for batch in batches] == sizes
    assert [batch.of(changes_df).count() / PER_DAY for batch in batches] == sizes


def test_batch_scans_log_at_most_five_times(spark, make_source):
    row_count, timestamp = 5_000, datetime(2024, 9, 1)
    log = [(key, "INSERT", key, None, "Ana", 1, timestamp) for key in range(row_count)]
    source = make_source(
        students_log=[*log, (row_count, "UPDATE", row_count, 0, "Ana", 1, timestamp)]
    )
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000})
    with work_done(session) as metrics:
        table_df = replay.replay_log(
            log_to_changes(Catalog(session, source).read(LOG)), STUDENTS
        ).table
        assert_rows(table_df, [(key + 1, "Ana", 1) for key in range(row_count)])
    assert metrics["read"] < 5.1 * row_count


def test_full_replay_materializes_only_conflicting_and_skipped_entries(
    spark, make_source
):
    source = make_source(
        students_log=make_log_with_gaps(conflict_at=200), study_groups=ONE_GROUP
    )
    catalog = Catalog(spark, source)
    with scratch_sizes(spark) as rows_written:
        result = replay.replay_log(
            log_to_changes(catalog.read(LOG)), STUDENTS, catalog.read(GROUPS)
        )
        statuses = rows(result.outcomes, "seq", "status")
    assert_rows(statuses, serial.replay_log_outcomes(read_tables(source)))
    assert max(rows_written) < DAYS * PER_DAY / 5


def test_groups_table_too_large_to_broadcast_is_scanned_once(spark, make_source):
    group_count = 5_000
    timestamp = datetime(2024, 9, 1)
    group_ids = [7, group_count, None, 8]
    log = [
        (key, "INSERT", key, None, "Ana", group_id, timestamp)
        for key, group_id in enumerate(group_ids)
    ]
    log.append((4, "UPDATE", 9, 0, "Ana", 7, timestamp))
    source = make_source(
        study_groups=[(key, f"g{key}", 0) for key in range(group_count)]
    )
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    changes_df = log_to_changes(make_df(session, LOG.schema, log))
    groups_df = Catalog(session, source).read(GROUPS)
    with work_done(session) as metrics:
        result = replay.replay_until_conflict(changes_df, STUDENTS, groups_df)
    assert metrics["read"] < 1.1 * group_count
    assert_rows(
        rows(result.skipped, "seq", "status"), [(n, "missing_group") for n in (1, 2)]
    )
    assert_rows(result.table_before_conflict(), [(0, "Ana", 7)])


def test_changes_with_null_min_or_max_timestamps_are_not_dropped(spark):
    timestamps = [None, datetime.min, datetime.max]
    log = [
        (key, "INSERT", key, None, "Ana", 1, timestamp)
        for key, timestamp in enumerate(timestamps)
    ]
    changes_df = log_to_changes(
        make_df(session_with(spark, {TASK_ROWS_KEY: 2}), LOG.schema, log)
    )
    table_df, conflict_df = replay.strict_restore(changes_df, STUDENTS)
    assert_rows(table_df, [(key, "Ana", 1) for key in range(3)])
    assert conflict_df.isEmpty()
