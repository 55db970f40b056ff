"""Jobs that compute compensation from submitted salaries and bonus percentages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from rollbook.functions import numbers
from rollbook.operators.sketches import approx_decimal_percentiles
from rollbook.sources.catalog import Catalog, Source
from rollbook.tables import PAY_INPUTS

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def annual_compensation(spark: SparkSession, source: Source) -> DataFrame:
    """Add the exact annual ``compensation`` to each submission, or null if it is invalid."""
    compensation = numbers.annual_compensation(
        col("monthly_salary"), col("bonus_percent")
    )
    return (
        Catalog(spark, source).read(PAY_INPUTS).withColumn("compensation", compensation)
    )


def compensation_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the valid submissions and count the invalid ones by rejection reason."""
    status = numbers.validate_pay_inputs(col("monthly_salary"), col("bonus_percent"))
    annual_salary = (col("monthly_salary") * numbers.MONTHS_PER_YEAR).cast(
        "decimal(38,2)"
    )
    return (
        annual_compensation(spark, source)
        .groupBy(status.alias("status"))
        .agg(
            count("*").alias("submissions"),
            count_distinct("employee_id").alias("employees"),
            F.sum(when(isnotnull("compensation"), annual_salary)).alias("base_total"),
            F.sum("compensation").alias("compensation_total"),
        )
    )


def approx_compensation_quantiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of valid compensation amounts, with a rank error of at most 0.05%."""
    return approx_decimal_percentiles(
        annual_compensation(spark, source), "compensation", percentiles
    )
