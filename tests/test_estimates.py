"""Sketches stay within their error bounds, and the forecast generalizes to held-out outcomes."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc, when

from rollbook.operators.sketches import approx_frequent_values
from rollbook.plans import activity, pay
from rollbook.plans.moments import FORECAST_CUTOFF
from rollbook.plans.removal_risk import predict_student_removal, build_student_features
from rollbook.plans.shared_sql import replay_sql
from rollbook.sources.catalog import Catalog
from rollbook.steps.feeds import read_history
from tests import datasets
from tests.datasets import read_tables, write_tables
from tests.expectations import expected_rows
from tests.support import assert_rows, connect_duckdb, rows


@pytest.fixture(scope="module", params=["sample", "tangled", "empty"])
def source(request, sample, tangled, tmp_path_factory):
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return tangled if request.param == "tangled" else str(sample / "sf0.01")


def test_approx_busiest_keys_are_within_error_bounds(spark, source):
    log = read_tables(source)["students_log"]
    counts = Counter(("group", entry["group_id"]) for entry in log)
    for entry in log:
        new_id = entry["new_student_id"]
        old_id = entry["old_student_id"]
        counts["student", old_id if new_id is None else new_id] += 1
    del counts["student", None]
    heavy_hitters = activity.approx_busiest_keys(spark, source).collect()
    estimates = {row[:2]: row.entries for row in heavy_hitters}
    assert {
        key for key, count in counts.items() if count >= 0.005 * len(log)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.004 * len(log)
        assert abs(estimate - counts[key]) <= 0.001 * len(log)


def test_saturated_sketch_finds_value_at_frequency_threshold(spark):
    value = when(col("id") % 1_000 == 0, -1).otherwise(col("id"))
    ((_, found, count),) = approx_frequent_values(
        spark.range(600_000), 0.001, v=value
    ).collect()
    assert found == -1 and 600 <= count <= 600 + 0.0003 * 600_000


def test_approx_distinct_ids_by_day_are_within_error_bounds(spark, source):
    by_day = defaultdict(list)
    for entry in read_tables(source)["students_log"]:
        by_day[entry["action_date"].date()].append(
            {entry["old_student_id"], entry["new_student_id"]}
        )
    result = (
        activity.approx_students_changed(spark, source)
        .orderBy(desc("log_day"))
        .collect()
    )
    assert [row.log_day for row in result] == sorted(by_day, reverse=True)
    cumulative_ids = set()
    for row in result:
        daily_ids = set().union(*by_day[row.log_day]) - {None}
        cumulative_ids |= daily_ids
        assert row.entries == len(by_day[row.log_day])
        assert row.ids_that_day == pytest.approx(len(daily_ids), rel=0.05, abs=2)
        assert row.ids_since == pytest.approx(len(cumulative_ids), rel=0.05, abs=2)


def assert_percentiles(spark, source):
    submissions = expected_rows(pay.annual_compensation, source)
    amounts = sorted(amount for *_, amount in submissions if amount is not None)
    result = sorted(pay.approx_compensation_quantiles(spark, source).collect())
    assert [percentile for percentile, _ in result] == (
        list(pay.PERCENTILES) if amounts else []
    )
    assert [amount for _, amount in result] == sorted(amount for _, amount in result)
    tolerance = 0.001 * len(amounts) + 1
    for percentile, amount in result:
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(amounts) * percentile / 100
            <= max_rank + tolerance
        )


def test_percentiles_are_input_values_within_rank_tolerance(spark, source):
    assert_percentiles(spark, source)


def test_percentiles_preserve_decimals_beyond_double_precision(spark, make_source):
    salaries = [
        Decimal("9999999999999999.99") - Decimal(cents) / 100 for cents in range(3_000)
    ]
    submissions = [(1, salary, Decimal("0.01")) for salary in salaries]
    assert_percentiles(spark, make_source(pay_inputs=submissions))


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()[labels]
    positives = len(ranks)
    negatives = len(scores) - len(ranks)
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def test_forecast_auc_is_comparable_to_group_delete_rate_baseline(
    spark, sample, target
):
    source = str(sample / "sf0.01")
    scores = predict_student_removal(spark, source, target)
    with connect_duckdb(source) as connection:
        snapshot_sql = replay_sql(f"TIMESTAMP '{FORECAST_CUTOFF}'")
        expected = connection.sql(f"SELECT id, group_id FROM {snapshot_sql}").fetchall()
    assert_rows(rows(scores, "id", "group_id"), expected)

    actions, deleted_ids = defaultdict(list), set()
    for entry in read_tables(source)["students_log"]:
        time_since_cutoff = entry["action_date"] - FORECAST_CUTOFF
        if time_since_cutoff <= timedelta(0):
            actions[entry["group_id"]].append(entry["action"])
        elif time_since_cutoff <= timedelta(days=60) and entry["action"] == "DELETE":
            deleted_ids.add(entry["old_student_id"])
    delete_rates = {
        group: ops.count("DELETE") / len(ops) for group, ops in actions.items()
    }
    students = scores.collect()
    labels = [row.id in deleted_ids for row in students]
    model_auc = area_under_curve([row.score for row in students], labels)
    baseline_auc = area_under_curve(
        [delete_rates[row.group_id] for row in students], labels
    )
    assert model_auc >= baseline_auc - 0.03 > 0.5
    assert all(0 <= row.score <= 1 for row in students)
    assert PipelineModel.load(Catalog(spark, target).folder("model")).stages


def test_forecast_ignores_entries_after_cutoff(spark, tangled, make_source):
    log = datasets.generate_edge_case_tables(seed=1)["students_log"]
    truncated = make_source(
        students_log=[entry for entry in log if entry[-1] <= FORECAST_CUTOFF]
    )
    scores = rows(predict_student_removal(spark, truncated))
    assert scores and scores == rows(predict_student_removal(spark, tangled))


def test_forecast_ranks_by_group_with_insufficient_training_data(
    spark, make_source, target
):
    entries = [("INSERT", 1, None, "Ana", 1), ("INSERT", 2, None, "Ben", 2)]
    entries.append(("DELETE", None, 3, "Cy", 2))
    log = [(number, *entry, FORECAST_CUTOFF) for number, entry in enumerate(entries)]
    scores = predict_student_removal(spark, make_source(students_log=log), target)
    safer, riskier = scores.orderBy("id").collect()
    assert safer.score < riskier.score

    catalog = Catalog(spark, target)
    features = build_student_features(read_history(catalog), FORECAST_CUTOFF).orderBy(
        "id"
    )
    rescored = PipelineModel.load(catalog.folder("model")).transform(features).collect()
    assert [row.probability[1] for row in rescored] == pytest.approx(
        [safer.score, riskier.score]
    )
