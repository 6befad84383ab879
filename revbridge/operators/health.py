"""Account health: the wide account-month activity table, an explainable score, and what precedes movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import month_of, with_months, zero_if_null

ACTIVITY_COLUMNS = (
    "account_id", "month_date", "current_mrr", "movement_type", "usage_events", "distinct_features",
    "usage_errors", "tickets_opened", "escalated_tickets", "unresolved_tickets",
)


def monthly_ticket_activity(tickets: DataFrame) -> DataFrame:
    """Tickets opened, escalated and still unresolved per account and submission month."""
    return tickets.groupBy("account_id", month_of("submitted_at").alias("month_date")).agg(
        F.count(F.lit(1)).alias("tickets_opened"),
        F.count_if(F.col("escalation_flag")).alias("escalated_tickets"),
        F.count_if(F.col("closed_at").isNull()).alias("unresolved_tickets"),
    )


def account_month_activity(account_months: DataFrame, usage_monthly: DataFrame, tickets: DataFrame) -> DataFrame:
    """MRR movement, product usage and support activity per account and window month.

    All three inputs are keyed by (account_id, month_date) with one row per key
    on the usage and ticket sides, so rows are never multiplied.
    """
    usage = usage_monthly.select(
        "account_id", "month_date",
        F.col("total_usage_events").alias("usage_events"),
        F.col("distinct_features_used").alias("distinct_features"),
        F.col("total_errors").alias("usage_errors"),
    )
    grid = account_months.select("account_id", "month_date", "current_mrr", "movement_type")
    joined = with_months(with_months(grid, usage), monthly_ticket_activity(tickets))
    counts = ("usage_events", "distinct_features", "usage_errors", "tickets_opened", "escalated_tickets",
              "unresolved_tickets")
    return joined.select(
        "account_id", "month_date", "current_mrr", "movement_type",
        *[zero_if_null(c, T.LongType()).alias(c) for c in counts],
    )


def usage_day_bits(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """``(account_id, month_date, days)``: a bit for each day of the month on which the account used the product.

    Usage is reduced to one number per subscription and month before it moves; days that several subscriptions
    of an account share are one bit, so they count once.
    """
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("usage_date") - 1)
    monthly = usage.where(F.col("usage_date").isNotNull()).groupBy(
        "subscription_id", month_of("usage_date").alias("month_date")).agg(F.bit_or(day).alias("days"))
    owners = subscriptions.select("subscription_id", "account_id").distinct()
    return monthly.join(owners, "subscription_id").groupBy("account_id", "month_date").agg(F.bit_or("days").alias("days"))


def handled_tickets(tickets: DataFrame) -> DataFrame:
    """Per account and submission month: tickets, and those closed by month end without an escalation."""
    in_time = F.col("closed_at").cast("date") <= F.last_day(F.col("submitted_at").cast("date"))
    handled = in_time & ~F.coalesce("escalation_flag", F.lit(False))
    return tickets.groupBy("account_id", month_of("submitted_at").alias("month_date")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(handled).alias("handled"))


def against_recent_months(column: str) -> Column:
    """``column`` in percent of its mean over the three months before, at most 100; 100 without such a mean.

    Whole numbers and money are compared by sums, so the only rounding is that of the result.
    """
    before = Window.partitionBy("account_id").orderBy("month_date").rowsBetween(-3, -1)
    total, months = F.sum(column).over(before), F.count(column).over(before)
    percent = (100 * F.col(column) * months).cast("decimal(28,2)") / total.cast("decimal(24,2)")
    return F.when(total > 0, F.least(percent, F.lit(100))).otherwise(F.lit(100))


def account_health_score(account_months: DataFrame, usage_days: DataFrame, tickets: DataFrame) -> DataFrame:
    """Revenue, usage and support scores of every paying account and month, their mean, and the weakest.

    Revenue and days of use are compared with the account's own last three months, support is the share of the
    month's tickets handled in time.  ``account_months`` has every month of each account; ``usage_days`` is
    :func:`usage_day_bits`.
    """
    keys = ["account_id", "month_date"]
    grid = (
        account_months.select(*keys, "mrr")
        .join(usage_days.select(*keys, F.bit_count("days").alias("used")), keys, "left")
        .join(handled_tickets(tickets), keys, "left")
        .withColumn("used", zero_if_null("used", T.LongType()))
    )
    score = T.DecimalType(5, 2)
    support = F.when(F.col("tickets") > 0, (100 * F.col("handled")) / F.col("tickets")).otherwise(F.lit(100))
    scores = grid.select(
        *keys, "mrr",
        F.round(against_recent_months("mrr"), 2).cast(score).alias("revenue_score"),
        F.round(F.when(F.col("used") == 0, F.lit(0)).otherwise(against_recent_months("used")), 2).cast(score).alias("usage_score"),
        F.round(support, 2).cast(score).alias("support_score"),
    ).where(F.col("mrr") > 0)
    signals = ("revenue", "usage", "support")
    lowest = F.least(*[f"{s}_score" for s in signals])
    weakest = F.coalesce(*[F.when(F.col(f"{s}_score") == lowest, F.lit(s)) for s in signals])
    mean = sum((F.col(f"{s}_score") for s in signals[1:]), F.col("revenue_score")) / 3
    return scores.select(
        *keys, *[f"{s}_score" for s in signals], F.round(mean, 2).cast(score).alias("health_score"),
        F.when(lowest < 100, weakest).alias("weakest_signal"))


LEADING_MONTHS = 6
LEADING_FIGURES = ("usage_events", "distinct_features", "usage_errors", "tickets_opened", "escalated_tickets")
EXPLAINED_MOVEMENTS = ("churn", "contraction", "expansion", "retained")


def activity_before_movements(activity: DataFrame) -> DataFrame:
    """Mean activity one to six months before accounts churn, shrink, grow or stay.

    ``activity`` is :func:`account_month_activity`.  Only movements of accounts that paid in all six months before
    count.  One window carries these months along as an array; they become rows only where a movement counts.
    """
    before = Window.partitionBy("account_id").orderBy("month_date").rowsBetween(-LEADING_MONTHS, -1)
    earlier = F.collect_list(F.struct("current_mrr", *LEADING_FIGURES)).over(before)
    counted = (
        activity.select("movement_type", earlier.alias("earlier"))
        .where(F.col("movement_type").isin(*EXPLAINED_MOVEMENTS) & (F.size("earlier") == LEADING_MONTHS))
        .where(F.forall("earlier", lambda month: month["current_mrr"] > 0))
    )
    months = counted.select("movement_type", F.posexplode("earlier").alias("place", "month"))
    mean = lambda name: F.sum(f"month.{name}").cast("double") / F.count(F.lit(1))
    return months.groupBy("movement_type", (LEADING_MONTHS - F.col("place")).alias("months_before")).agg(
        F.count(F.lit(1)).alias("account_months"), mean("current_mrr").alias("avg_mrr"),
        *[mean(name).alias(f"avg_{name}") for name in LEADING_FIGURES])
