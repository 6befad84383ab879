"""Data-quality checks.  Each check returns a DataFrame of its violations.

No rows means the check passes.  The checks are generic over a dataset and
column, so the same primitive serves the raw, staged, intermediate and mart
datasets.  All of them are single aggregations or anti joins: duplicate
counting uses map-side partial aggregation, so a hot key is reduced before
it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.schemas import MONEY_SUM
from revbridge.settings import RECONCILE_TOLERANCE


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value (exact match).

    Parent keys are merged, never broadcast: a table of keys is small on disk but not in the Spark driver's memory.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys.hint("merge"), F.col(column) == F.col("__parent_key"), "left_anti"
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (compared exactly), with their counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def accepted_range(df: DataFrame, column: str, min_value=0) -> DataFrame:
    """Rows whose ``column`` lies below ``min_value``; the bound and NULL pass."""
    return df.where(F.col(column) < F.lit(min_value))


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Composite keys held by more than one row, with their counts."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _beyond_tolerance(diff: Column, tolerance: str) -> Column:
    return F.abs(diff) > F.lit(tolerance).cast(T.DecimalType(38, 2))


def delta_arithmetic(detail: DataFrame, tolerance: str = RECONCILE_TOLERANCE) -> DataFrame:
    """Whole detail rows where prior MRR plus delta misses current MRR by more than ``tolerance``."""
    diff = F.col("prior_mrr") + F.col("mrr_delta") - F.col("current_mrr")
    return detail.where(_beyond_tolerance(diff, tolerance))


def waterfall_reconciles(monthly: DataFrame, tolerance: str = RECONCILE_TOLERANCE) -> DataFrame:
    """Months where beginning MRR plus net new MRR misses ending MRR."""
    calculated = (F.col("beginning_mrr") + F.col("net_new_mrr")).cast(MONEY_SUM)
    return monthly.select(
        "month_date", "beginning_mrr", "net_new_mrr", "ending_mrr",
        calculated.alias("calculated_ending_mrr"),
    ).where(_beyond_tolerance(F.col("calculated_ending_mrr") - F.col("ending_mrr"), tolerance))


def month_chain(monthly: DataFrame, tolerance: str = RECONCILE_TOLERANCE) -> DataFrame:
    """Months whose ending MRR differs from the next month's beginning MRR.

    The bridge has one row per month, so the unpartitioned window sees only
    as many rows as the window has months.
    """
    nxt = F.lead("beginning_mrr").over(Window.orderBy("month_date"))
    return (
        monthly.select("month_date", "ending_mrr", nxt.alias("next_month_beginning_mrr"))
        .where(F.col("next_month_beginning_mrr").isNotNull())
        .where(_beyond_tolerance(F.col("ending_mrr") - F.col("next_month_beginning_mrr"), tolerance))
    )
