"""Jobs must match serial execution when shuffle output is repeatedly lost and recomputed."""

from pyspark.sql.functions import col

from rollbook.operators.numbering import number_rows
from rollbook.plans.groups import apply_group_requests
from rollbook.scratch import materialize_counted
from tests import serial
from tests.datasets import read_tables
from tests.support import assert_rows, losing_shuffles


def test_row_numbers_stay_gapless_and_counts_exact_after_shuffle_loss(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys_df = (
        session.range(6_000).select((col("id") * 7 % 3_000).alias("key")).distinct()
    )
    with losing_shuffles(session):
        assert materialize_counted(keys_df, col("key") < 40)[1] == 40
        numbered_df, next_start = number_rows(keys_df, "number", ["key"])
        assert_rows(numbered_df, [(key, key + 1) for key in range(3_000)])
    assert next_start == 3_001


def test_conflicting_requests_match_serial_execution_after_shuffle_loss(spark, tangled):
    expected = serial.apply_group_requests(read_tables(tangled))
    with losing_shuffles(spark):
        assert_rows(apply_group_requests(spark, tangled), expected)
