"""Store and read the five marts as Parquet tables under one destination folder.

The account-month waterfall detail is partitioned by ``month_date`` so that
month filters prune files and a refresh can replace single months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Marts stored partitioned by month.
PARTITIONED = {"fct_mrr_waterfall": "month_date"}

# Marts stored as one sorted file, in this order.
SORTED = {"fct_mrr_waterfall_monthly": "month_date"}


def mart_path(destination: str, name: str) -> str:
    """Location of mart ``name`` under ``destination``."""
    return f"{destination.rstrip('/')}/{name}"


def write_mart(df: DataFrame, destination: str, name: str) -> int:
    """Replace one stored mart and return its row count, counted during the write."""
    if name in SORTED:
        # The bridge has one row per month, so a single sorted file is small.
        df = df.orderBy(SORTED[name]).coalesce(1)
    if name in PARTITIONED:
        # Rows arrive partitioned by account; range-partitioning by (month, account) first gives each
        # task one contiguous slice, so it writes one or two month folders instead of one file in every
        # month folder.  Adaptive execution sizes the ranges.
        df = df.repartitionByRange(PARTITIONED[name], "account_id")
    # Observed above any range partitioning, so the sampling pass of the partitioner is not counted.
    seen = Observation(f"mart_{name}")
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if name in PARTITIONED:
        writer = writer.partitionBy(PARTITIONED[name])
    writer.parquet(mart_path(destination, name))
    return int(seen.get["rows"])


def write_marts(marts: dict[str, DataFrame], destination: str) -> dict[str, int]:
    """Replace every mart; a rerun overwrites, it never appends."""
    return {name: write_mart(df, destination, name) for name, df in marts.items()}


def read_mart(spark: SparkSession, destination: str, name: str, columns=None) -> DataFrame:
    """Read a stored mart, restoring the column order when ``columns`` is given."""
    df = spark.read.parquet(mart_path(destination, name))
    if name in SORTED:
        df = df.orderBy(SORTED[name])
    return df.select(*columns) if columns else df
