"""Product-usage reports: adoption, reach, late arrivals, id collisions, copies, stray usage.

Usage is the largest table and one subscription may hold a large share of it.
Every report therefore aggregates usage per subscription (or per row
content) map-side before any join or shuffle keyed on the subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import month_of, zero_if_null
from revbridge.session import pin_table

USAGE_COLUMNS = ("usage_id", "subscription_id", "usage_date", "feature_name", "usage_count",
                 "usage_duration_secs", "error_count", "is_beta_feature", "loaded_at")


def _feature_partials(usage: DataFrame) -> DataFrame:
    """Usage with a date and feature, pre-aggregated per subscription, month and feature."""
    return (
        usage.where(F.col("usage_date").isNotNull() & F.col("feature_name").isNotNull())
        .groupBy("subscription_id", month_of("usage_date").alias("month_date"), "feature_name")
        .agg(
            F.sum("usage_count").alias("usage_events"),
            F.sum("error_count").alias("errors"),
            F.bool_or(F.col("is_beta_feature")).alias("beta"),
        )
    )


def _with_owner(partials: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return partials.join(subscriptions.select("subscription_id", "account_id"), "subscription_id", "inner")


def feature_adoption_monthly(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per feature and month: adopting accounts, usage events, errors, beta flag."""
    return (
        _with_owner(_feature_partials(usage), subscriptions)
        .groupBy("month_date", "feature_name")
        .agg(
            F.count_distinct("account_id").alias("adopting_accounts"),
            zero_if_null(F.sum("usage_events"), T.LongType()).alias("usage_events"),
            zero_if_null(F.sum("errors"), T.LongType()).alias("error_count"),
            F.coalesce(F.bool_or("beta"), F.lit(False)).alias("beta"),
        )
    )


def approx_feature_reach(usage: DataFrame, subscriptions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`feature_adoption_monthly`, with a HyperLogLog++ estimate of the accounts.

    The sketch is mergeable, so the distinct estimate needs no shuffle of
    account ids per feature; ``rsd`` is its relative standard deviation.
    """
    return (
        _with_owner(_feature_partials(usage), subscriptions)
        .groupBy("month_date", "feature_name")
        .agg(
            F.approx_count_distinct("account_id", rsd).alias("approx_accounts"),
            zero_if_null(F.sum("usage_events"), T.LongType()).alias("usage_events"),
        )
    )


LATE_AFTER_HOURS = 48


def _micros_between(earlier, later):
    return F.expr(f"timestampdiff(MICROSECOND, {earlier}, {later})")


def late_usage_arrivals(usage: DataFrame, lateness_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per usage month: rows and events loaded more than ``lateness_hours`` after their day began."""
    delay = _micros_between("CAST(usage_date AS TIMESTAMP_NTZ)", "loaded_at")
    late = F.col("delay") > F.lit(lateness_hours * 3600 * 1_000_000)
    return (
        usage.where(F.col("usage_date").isNotNull())
        .select(month_of("usage_date").alias("month_date"), "usage_count", delay.alias("delay"))
        .groupBy("month_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(late).alias("late_rows"),
            zero_if_null(F.sum(F.when(late, F.col("usage_count"))), T.LongType()).alias("late_usage_events"),
            (F.max("delay") / F.lit(86_400_000_000.0)).alias("max_delay_days"),
        )
    )


def usage_id_collisions(usage: DataFrame) -> DataFrame:
    """Per repeated usage id: rows, distinct events, whether unrelated events collide, exact copies.

    Identical rows are collapsed first (one partial aggregation over whole
    rows), so the per-id step sees each distinct row once with its count.
    """
    whole_rows = usage.groupBy(*USAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    event = F.struct("subscription_id", "usage_date", "feature_name", "usage_count")
    per_id = (
        whole_rows.where(F.col("usage_id").isNotNull())
        .groupBy("usage_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(event).alias("distinct_events"),
        )
        .where(F.col("row_count") >= 2)
    )
    return per_id.select(
        "usage_id",
        F.col("row_count").cast(T.LongType()),
        F.col("distinct_events").cast(T.LongType()),
        (F.col("distinct_events") > 1).alias("is_collision"),
        (F.col("row_count") - F.col("distinct_rows")).cast(T.LongType()).alias("identical_copies"),
    )


def copy_counts(usage: DataFrame) -> DataFrame:
    """Each distinct usage row once with ``copies``, the number of identical rows.

    Rows are copies only when every column is equal (NULLs equal, text
    exact); rows sharing a usage id but differing anywhere stay apart.  The
    count aggregates map-side, so a row delivered very many times is
    collapsed before it is shuffled.
    """
    return usage.groupBy(*USAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def split_copies(counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From :func:`copy_counts`: the distinct rows, and the surplus copies with their count."""
    unique_rows = counted.select(*USAGE_COLUMNS)
    surplus = counted.where(F.col("copies") > 1).select(
        *USAGE_COLUMNS, (F.col("copies") - 1).alias("extra_copies"))
    return unique_rows, surplus


def exact_copies(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split usage into each distinct row once, and the surplus copies with their count."""
    return split_copies(copy_counts(usage))


def subscription_periods(subscriptions: DataFrame) -> DataFrame:
    """Each subscription id once, with the distinct periods of its rows as an array."""
    period = F.struct(F.col("start_date").alias("first"), F.col("end_date").alias("last"))
    return subscriptions.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id").agg(
        F.collect_set(period).alias("periods"))


def usage_outside_subscription(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Usage on days no subscription row with its id was active, or of unknown subscriptions.

    The periods are stored first.  Usage then meets a plain table in a single join, whose partitions Spark splits
    where one subscription holds a large share of all rows.
    """
    periods = pin_table(subscription_periods(subscriptions), "subscription-periods")
    day = F.col("usage_date")
    active = F.exists("periods", lambda p: (p["first"] <= day) & (p["last"].isNull() | (day <= p["last"])))
    joined = usage.where(day.isNotNull()).join(periods, "subscription_id", "left")
    return joined.where(~F.coalesce(active, F.lit(False))).select(
        "usage_id", "subscription_id", "usage_date", "usage_count",
        F.when(F.col("periods").isNull(), F.lit("unknown_subscription")).otherwise(F.lit("outside_period")).alias("issue"),
    )
