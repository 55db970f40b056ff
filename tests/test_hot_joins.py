"""Many-to-one joins return correct results and balanced partitions under key skew."""

import pytest
from pyspark.sql.functions import array, col, length, lit, spark_partition_id, when

from rollbook.operators.components import connected_components
from rollbook.operators.hot_joins import join_lookups, join_lookup, semi_join_by_key
from rollbook.operators.load import validated_load
from rollbook.operators.mutate import cascade_delete, update_by_key
from rollbook.operators.selection import lookup_by_key
from rollbook.operators.validate import check_foreign_key, with_parent_flag
from rollbook.plans import audit, groups, students, values
from rollbook.session import TASK_ROWS_KEY
from rollbook.tables import GROUPS
from tests.expectations import expected_rows
from tests.support import assert_rows, explain_plan, rows, session_with, work_done

NUM_ROWS = 30_000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def unaided(spark):
    """Return a session with auto-broadcast and AQE disabled, so Spark does not mitigate skew."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 16,
    }
    return session_with(spark, NO_BROADCAST | settings | {TASK_ROWS_KEY: 100})


def make_skewed_df(session):
    """Build a DataFrame where keys 7, -1 (unmatched) and null each have 25% of the rows."""
    key = array(lit(7), lit(-1), lit(None), col("id") % 4_001)[col("id") % 4]
    return session.range(0, NUM_ROWS, 1, 4).select(
        col("id").alias("n"), key.cast("int").alias("key")
    )


def make_parents_df(session):
    return session.range(0, 3_000, 1, 2).select("id", -col("id")).toDF("key", "val")


def max_partition_share(df):
    sizes = rows(df, spark_partition_id())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_hot_keys_balances_partitions_and_preserves_results(unaided, how):
    df = make_skewed_df(unaided)
    parents = make_parents_df(unaided)
    salted = join_lookup(df, parents, "key", how)
    unsalted = df.join(parents, "key", how)
    assert rows(salted) == rows(unsalted, *salted.columns)
    assert max_partition_share(salted) < 0.13 and max_partition_share(unsalted) >= 0.25


PROBES = {
    "parent flag": lambda df, parents: with_parent_flag(df, parents, "key", "key"),
    "foreign key": lambda df, parents: check_foreign_key(df, parents, "key", "key"),
    "cascade": lambda df, parents: cascade_delete(
        parents, df, parents, "key", "key"
    ).removed,
    "key filter": lambda df, parents: semi_join_by_key(df, df, "key"),
    "lookup": lambda df, parents: lookup_by_key(parents, df, "key"),
    "update": lambda df, parents: update_by_key(
        parents, df.withColumn("val", df.n), "key", "n"
    )[1],
}


@pytest.mark.parametrize("probe", PROBES)
def test_lookup_operators_avoid_partition_skew(unaided, probe):
    assert (
        max_partition_share(
            PROBES[probe](make_skewed_df(unaided), make_parents_df(unaided))
        )
        < 0.13
    )


def test_join_lookups_samples_once_to_salt_multiple_joins(unaided):
    name = when(col("n") % 3 == 0, "hot").when(
        col("n") % 3 == 1, col("n").cast("string")
    )
    df = make_skewed_df(unaided).withColumn("name", name)
    parents = make_parents_df(unaided)
    names = df.select("name", length("name").alias("length")).distinct().dropna()
    for lookups in ({"key": parents, "name": names}, {"name": names, "key": parents}):
        with work_done(unaided) as metrics:
            salted = join_lookups(df, lookups, spread="n")
        unsalted = df.join(parents, "key", "left").join(names, "name", "left")
        assert rows(salted) == rows(unsalted, *salted.columns)
        assert metrics["jobs"] == 1 and max_partition_share(salted) < 0.13


def test_connected_components_avoids_skew_on_high_degree_vertex(unaided):
    edges = unaided.range(1, NUM_ROWS, 1, 4).select(lit(0).cast("bigint"), "id")
    with work_done(unaided) as metrics:
        components = connected_components(edges)
    assert list(rows(components, "component").values()) == [NUM_ROWS]
    assert metrics["largest_task"] < 0.3 * NUM_ROWS


def test_validated_load_avoids_skew_on_duplicate_names(unaided):
    unaided.conf.set(TASK_ROWS_KEY, NUM_ROWS // 20)
    stored = unaided.range(-5, 0).selectExpr("id", "string(id) AS name", "0L AS c_val")
    batch = unaided.range(0, NUM_ROWS, 1, 4).selectExpr(
        "id AS n", "id", "'Popular' AS name"
    )
    with work_done(unaided) as metrics:
        load = validated_load(stored, batch, GROUPS, "n", start=None)
        assert rows(load.outcomes, "status") == {
            ("accepted",): 1,
            ("duplicate_name",): NUM_ROWS - 1,
        }
    assert metrics["largest_task"] < 0.5 * NUM_ROWS


def test_join_skips_salting_for_unskewed_or_empty_input(unaided):
    parents = make_parents_df(unaided).toDF("n", "val")
    assert "Generate" not in explain_plan(
        join_lookup(make_skewed_df(unaided), parents, "n")
    )
    assert join_lookup(make_skewed_df(unaided).limit(0), parents, "n").isEmpty()


def test_broadcast_join_skips_sampling(spark):
    with work_done(spark) as metrics:
        joined = join_lookup(make_skewed_df(spark), make_parents_df(spark), "key")
    assert metrics["jobs"] == 0 and "BroadcastHashJoin" in explain_plan(joined)


def test_join_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="copies"):
        join_lookup(make_skewed_df(spark), make_parents_df(spark), "key", "full")


JOBS = [
    audit.find_orphan_students,
    groups.merge_duplicate_groups,
    students.lookup_students,
    students.move_students_by_name,
    values.update_values,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_results_are_unchanged_when_nearly_all_keys_are_hot(spark, tangled, job):
    session = session_with(spark, NO_BROADCAST | {TASK_ROWS_KEY: 2})
    assert_rows(job(session, tangled), expected_rows(job, tangled))
