"""Train a model on the log to predict which students are likely to be deleted soon."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    log,
    log1p,
    struct,
    zeroifnull,
)

from rollbook.functions.times import TimestampLike, time_literal, to_datetime
from rollbook.operators.changes import DELETE, ORDER_COLUMNS, is_action, to_key_events
from rollbook.operators.grouping import union_by_name
from rollbook.operators.history import is_at_or_before
from rollbook.operators.hot_joins import join_lookup
from rollbook.plans.moments import FORECAST_CUTOFF
from rollbook.scratch import materialize
from rollbook.sources.catalog import Source
from rollbook.sources.runs import Run, commit_once
from rollbook.steps.feeds import read_history

FEATURES = ["group_risk", "activity", "idleness"]

# Pseudo-count of log entries used to smooth a group's delete rate toward the global rate.
SMOOTHING = 10

# Prior that high-risk groups lose more students, as ``(group_risk, label, students)`` examples.
# Its total weight is about one student, so it matters only while the log has too few outcomes.
PRIOR = ((-1.0, 0.0, 0.5), (-1.0, 1.0, 0.02), (1.0, 0.0, 0.5), (1.0, 1.0, 0.12))


def build_student_features(changes: DataFrame, moment: datetime) -> DataFrame:
    """Build point-in-time features for each student present at ``moment``.

    ``group_risk`` is the ratio of the group's smoothed delete rate to the global rate.
    ``activity`` counts the id's log entries and ``idleness`` the days since the last one. All three
    are log-transformed.
    """
    history = changes.filter(is_at_or_before(moment))
    group_stats = materialize(
        history.groupBy("after.group_id").agg(
            count("*").alias("entries"), count_if(is_action(DELETE)).alias("deletes")
        )
    )
    total_entries, total_deletes = group_stats.agg(
        F.sum("entries"), F.sum("deletes")
    ).first()
    global_rate = ((total_deletes or 0) + 1) / ((total_entries or 0) + 2)
    group_rate = (col("deletes") + global_rate * SMOOTHING) / (
        col("entries") + SMOOTHING
    )

    students = (
        to_key_events(history)
        .groupBy("id")
        .agg(
            F.max(struct(*ORDER_COLUMNS, "row.group_id")).alias("last"),
            count("*").alias("events"),
        )
        .select("id", "last.*", "events")
    )
    idle_days = datediff(time_literal(moment).cast("date"), col("at").cast("date"))
    return join_lookup(students, group_stats, "group_id", "inner").select(
        "id",
        "group_id",
        log(group_rate / global_rate).alias("group_risk"),
        log("events").alias("activity"),
        log1p(idle_days).alias("idleness"),
    )


def build_training_examples(
    changes: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Label the students present at ``start`` by whether their id has a DELETE by ``end``.

    Students with the same label and rounded features are aggregated into one example weighted by
    ``students``, so the optimizer iterates over a small table regardless of the log's size.
    """
    deleted = changes.filter(
        is_action(DELETE) & ~is_at_or_before(start) & is_at_or_before(end)
    )
    labels = deleted.select(
        col("old_id").alias("id"), lit(1.0).alias("label")
    ).distinct()
    rounded_features = [F.round(name, 1).alias(name) for name in FEATURES]
    return (
        build_student_features(changes, start)
        .join(labels, "id", "left")
        .groupBy(*rounded_features, zeroifnull("label").alias("label"))
        .agg(count("*").alias("students"))
    )


def _train(examples: DataFrame, folder: str) -> PipelineModel:
    """Fit a model on the examples and the prior, save it, and return the reloaded model."""
    prior_rows = inline(array(*[struct(*map(lit, row)) for row in PRIOR]))
    prior = examples.sparkSession.range(0, 1, numPartitions=1).select(prior_rows)
    examples = union_by_name(
        examples, prior.toDF("group_risk", "label", "students")
    ).fillna(0.0)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(weightCol="students", regParam=0.01),
    ]
    Pipeline(stages=stages).fit(examples).save(folder)
    return PipelineModel.load(folder)


def predict_student_removal(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: TimestampLike = FORECAST_CUTOFF,
    horizon_days: int = 60,
) -> DataFrame:
    """Score each student present at ``cutoff`` with the probability of a DELETE within the horizon.

    A logistic regression is trained on the students present one horizon earlier, whose outcomes are
    known by the cutoff. It is saved to the ``model`` folder and reloaded for scoring.
    Entries after the cutoff are not read. If the log is too short to contain any outcomes, the
    model falls back on its weak prior and ranks students by their group's delete rate.
    """
    cutoff = to_datetime(cutoff)

    def work(run: Run) -> None:
        changes = read_history(run.base, until=cutoff)
        start = cutoff - timedelta(days=horizon_days)
        examples = materialize(build_training_examples(changes, start, cutoff))
        scored = _train(examples, run.folder("model")).transform(
            build_student_features(changes, cutoff)
        )
        score = F.round(vector_to_array(col("probability"))[1], 8)
        run.report("scores", scored.select("id", "group_id", score.alias("score")))

    parameters = {"cutoff": cutoff, "horizon_days": horizon_days}
    version = commit_once(
        spark, source, target, "predict_student_removal", work, **parameters
    )
    return version.report("scores")
