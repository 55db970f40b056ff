"""Check physical plans for the pruning, pushdown and join strategies that large inputs need."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from rollbook.operators.load import validated_load
from rollbook.operators.validate import check_primary_key, with_parent_flag
from rollbook.plans import changelog, history, sql_access, values
from rollbook.steps import entries
from rollbook.streaming.requests import stream_import_log_lines
from tests.support import explain_plan


def test_parity_scans_one_column_once(spark, tangled):
    plan = explain_plan(values.parity_balance(spark, tangled))
    assert (
        plan.count("ReadSchema") == 1
        and "ReadSchema: struct<val:decimal(18,2)>" in plan
    )


def test_time_range_filter_is_pushed_down(spark, tangled):
    plan = explain_plan(changelog.filter_log_entries(spark, tangled))
    assert "GreaterThan(action_date" in plan and "LessThanOrEqual(action_date" in plan
    assert "Exchange" not in plan


def test_group_sizes_as_of_uses_partial_aggregation_and_column_pruning(spark, tangled):
    plan = explain_plan(history.group_sizes_as_of(spark, tangled))
    assert "partial_max" in plan and "Window" not in plan and "student_name" not in plan


@pytest.mark.parametrize(
    "job", [sql_access.call_sql_functions, sql_access.call_sql_restore]
)
def test_sql_functions_are_planned_as_equi_joins(spark, tangled, job):
    plan = explain_plan(job(spark, tangled))
    assert "Join" in plan
    assert not any(node in plan for node in ("NestedLoop", "Cartesian", "EvalPython"))


def test_sql_restore_timestamp_filter_is_pushed_down(spark, tangled):
    assert "LessThanOrEqual(action_date" in explain_plan(
        sql_access.call_sql_restore(spark, tangled)
    )


def sum_scan_metric(df, metric_name):
    """Execute the query and sum a metric across the scans that read the log."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    log_scans = [
        scan for scan in scans if "c_val" not in scan.relation().schema().simpleString()
    ]
    return sum(scan.metrics().apply(metric_name).value() for scan in log_scans)


@pytest.fixture
def nine_days(spark, make_source, tmp_path):
    """Create a log with one entry per daily partition and an import line duplicating the last."""
    log = [
        (day, "INSERT", day, None, "Ana", 1, datetime(2025, 1, day))
        for day in range(1, 10)
    ]
    lines = [(1, "9|INSERT|9||Ana|1|09/01/25 00:00:00.000000000")]
    source = make_source(students_log=log, log_lines=lines)
    changelog.store_log_by_day(spark, source, f"{tmp_path}/days")
    return [f"{tmp_path}/days", source]


def test_sql_restore_prunes_partitions_after_restore_time(spark, nine_days):
    snapshot_df = sql_access.call_sql_restore(
        spark.newSession(), nine_days, "03/01/25 12:00:00.000000000"
    )
    assert sum_scan_metric(snapshot_df, "numFiles") == snapshot_df.count() == 3


def test_import_scans_only_entries_in_its_id_range(spark, nine_days, monkeypatch):
    captured_dfs = []

    def load_spy(existing_df, *args, **kwargs):
        captured_dfs.append(existing_df)
        return validated_load(existing_df, *args, **kwargs)

    monkeypatch.setattr(entries, "validated_load", load_spy)
    assert stream_import_log_lines(spark.newSession(), nine_days).isEmpty()
    assert [
        sum_scan_metric(existing_df, "numOutputRows") for existing_df in captured_dfs
    ] == [1]


@pytest.fixture
def skewable(spark):
    """Return a session with AQE skew join thresholds low enough for small tables to reach."""
    session = spark.newSession()
    for conf_key, value in {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }.items():
        session.conf.set(conf_key, value)
    return session


def make_skewed_df(session):
    key = when(col("id") % 4 > 0, 0).otherwise(col("id") % 5_000)
    return session.range(0, 100_000, 1, 8).withColumn("key", key)


def test_primary_key_check_uses_skew_join(skewable):
    violations_df = check_primary_key(make_skewed_df(skewable), "key")
    violations_df.collect()
    assert "skew=true" in explain_plan(violations_df, "simple")


def test_parent_lookup_uses_skew_join(skewable):
    flagged_df = with_parent_flag(
        make_skewed_df(skewable), skewable.range(3_000), "key"
    )
    flagged_df.collect()
    assert "skew=true" in explain_plan(flagged_df, "simple")
