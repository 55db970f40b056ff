"""Generate reproducible random rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, conv, lit, md5, substring


def generate_random_rows(
    spark: SparkSession,
    num_rows: int = 10_000,
    low: int = 1,
    high: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Generate ``(id, val)`` rows with ids 1 to ``num_rows`` and integer values in ``[low, high)``.

    Each value is derived from the first 32 bits of the MD5 of ``'<seed>:<id>'``. Unlike
    ``rand(seed)``, this is independent of partitioning and task retries, and any database can
    reproduce it.
    """
    if not 0 < high - low <= 1 << 32:
        raise ValueError("The range must hold between 1 and 2**32 values.")
    digest = md5(concat(lit(f"{seed}:"), col("id").cast("string")))
    random_int = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    return spark.range(1, num_rows + 1).withColumn(
        "val", low + random_int % (high - low)
    )
