"""Subscription reports: renewal chains, trial conversion, anomalies, ARR/MRR mismatches.

Per-account orderings run over rows first reduced to one per account and day,
so a window never holds all subscriptions of a very large account; running
(unbounded preceding) frames are evaluated incrementally in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import zero_if_null
from revbridge.schemas import MONEY_SUM
from revbridge.settings import as_date

OPEN_END = dt.date(9999, 12, 31)


def renewal_chains(subscriptions: DataFrame) -> DataFrame:
    """Link each account's episodes that overlap or follow within a day into chains.

    A gaps-and-islands pass: a new chain begins at a start date that lies
    more than one day after every earlier episode has ended.  Rows sharing an
    account and start date always fall in one chain, so the rows are first
    reduced to one row per account and start day (map-side); the ordered
    window then sees at most one row per day of an account's history, however
    many subscriptions the account holds.  Chains are joined back to rows.
    """
    rows = subscriptions.where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "subscription_id", "account_id", "start_date",
        F.when(F.col("end_date").isNull(), F.lit(OPEN_END))
        .otherwise(F.greatest("end_date", "start_date")).alias("cover_end"),
        F.col("end_date").isNull().alias("is_open"),
    )
    days = rows.groupBy("account_id", "start_date").agg(
        F.max("cover_end").alias("day_end"),
        F.max("is_open").alias("day_open"),
        F.min("subscription_id").alias("day_min_id"),
        F.count(F.lit(1)).alias("day_rows"),
    )
    ordered = Window.partitionBy("account_id").orderBy("start_date")
    reach = F.max("day_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts_chain = reach.isNull() | (F.col("start_date") > F.date_add(reach, 1))
    numbered = days.withColumn("chain_no", F.sum(starts_chain.cast("int")).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chains = numbered.groupBy("account_id", "chain_no").agg(
        F.min("day_min_id").alias("chain_id"),
        F.min("start_date").alias("chain_start"),
        F.max("day_end").alias("chain_reach"),
        F.max("day_open").alias("chain_open"),
        F.sum("day_rows").alias("chain_size"),
    )
    day_chain = numbered.select("account_id", "start_date", "chain_no").join(chains, ["account_id", "chain_no"])
    return rows.join(day_chain, ["account_id", "start_date"]).select(
        "subscription_id", "account_id", "chain_id", "chain_start",
        F.when(~F.col("chain_open"), F.col("chain_reach")).alias("chain_end"),
        F.col("chain_size").cast(T.LongType()).alias("chain_size"),
    )


def trial_conversion(subscriptions: DataFrame) -> DataFrame:
    """For every trial row: whether and when the account started a paid subscription.

    Paid and trial start days of an account are reduced to distinct days
    first, then sorted together latest first (paid before trial on the same
    day), so a running minimum gives each trial day the earliest paid start on
    or after it.  The window sees at most two rows per day of an account's
    history, never all its subscriptions; trials are joined back by day.
    """
    base = subscriptions.where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
    trials = base.where(F.col("is_trial"))
    paid_days = base.where(~F.coalesce(F.col("is_trial"), F.lit(False)) & (F.col("mrr_amount") > 0)) \
        .select("account_id", "start_date").distinct().withColumn("kind", F.lit(1))
    trial_days = trials.select("account_id", "start_date").distinct().withColumn("kind", F.lit(0))
    latest_first = Window.partitionBy("account_id").orderBy(F.desc("start_date"), F.desc("kind")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paid_start = F.when(F.col("kind") == 1, F.col("start_date"))
    first_paid = (
        trial_days.unionByName(paid_days)
        .withColumn("first_paid_start", F.min(paid_start).over(latest_first))
        .where(F.col("kind") == 0)
        .select("account_id", "start_date", "first_paid_start")
    )
    return trials.join(first_paid, ["account_id", "start_date"], "left").select(
        "subscription_id", "account_id", F.col("start_date").alias("trial_start"),
        F.col("first_paid_start").isNotNull().alias("converted"),
        "first_paid_start",
        F.datediff("first_paid_start", "start_date").cast(T.IntegerType()).alias("days_to_convert"),
    )


def subscription_interval_anomalies(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per subscription row and each anomaly the revenue logic silently mishandles."""
    known = accounts.select(F.col("account_id").alias("known_id")).distinct().withColumn("known", F.lit(True))
    flagged = subscriptions.join(known, F.col("account_id") == F.col("known_id"), "left")
    checks = [
        ("null_start", F.col("start_date").isNull()),
        ("end_before_start", F.col("end_date") < F.col("start_date")),
        ("null_amount", F.col("mrr_amount").isNull()),
        ("negative_amount", F.col("mrr_amount") < 0),
        ("paid_trial", F.col("is_trial") & (F.col("mrr_amount") > 0)),
        ("unknown_account", F.col("account_id").isNotNull() & F.col("known").isNull()),
        ("null_account", F.col("account_id").isNull()),
    ]
    found = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return flagged.select("subscription_id", "account_id", F.explode(found).alias("anomaly"))


def arr_mrr_mismatch(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions whose annual amount is not exactly twelve times the monthly amount."""
    twelve = F.col("mrr_amount") * F.lit(12)
    return subscriptions.where(
        F.col("mrr_amount").isNotNull() & F.col("arr_amount").isNotNull() & (F.col("arr_amount") != twelve)
    ).select(
        "subscription_id", "mrr_amount", "arr_amount",
        (F.col("arr_amount") - twelve).cast(MONEY_SUM).alias("difference"),
        "billing_frequency",
    )


def plan_tier_mix(sub_months: DataFrame) -> DataFrame:
    """Active, paying and trial subscriptions and their MRR per plan tier and month.

    Reduced per subscription first, so the three distinct counts become plain
    conditional counts and no multi-distinct expansion is planned.
    """
    per_sub = sub_months.groupBy("month_date", "plan_tier", "subscription_id").agg(
        F.bool_or(F.col("mrr_amount") > 0).alias("paying"),
        F.bool_or(F.col("is_trial")).alias("trial"),
        F.sum("mrr_amount").alias("mrr"),
    )
    return per_sub.groupBy("month_date", "plan_tier").agg(
        F.count("subscription_id").alias("active_subscriptions"),
        F.count_if(F.col("paying") & F.col("subscription_id").isNotNull()).alias("paying_subscriptions"),
        F.count_if(F.col("trial") & F.col("subscription_id").isNotNull()).alias("trial_subscriptions"),
        F.coalesce(F.sum("mrr"), F.lit(0)).cast(MONEY_SUM).alias("tier_mrr"),
    )


OUTLOOK_MONTHS = 12


def committed_revenue_outlook(subscriptions: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """MRR under contract at the end of ``as_of``, month by month for a year, and what runs out.

    Subscriptions are summed once by the month in which they end; what is left in a month is the starting total
    less all that has ended before, so no subscription is repeated per month.  Nothing is assumed to renew.
    """
    last = as_date(as_of)
    first = last + dt.timedelta(days=1)
    if first.day != 1:
        raise ValueError(f"{last} is not the last day of a month")
    months = F.sequence(F.lit(first), F.add_months(F.lit(first), OUTLOOK_MONTHS - 1), F.expr("INTERVAL 1 MONTH"))
    in_force = (F.col("start_date") <= F.lit(last)) & (F.col("end_date").isNull() | (F.col("end_date") > F.lit(last)))
    counted = subscriptions.where(in_force).join(accounts.select("account_id").distinct(), "account_id", "left_semi")
    ends = F.when(F.col("end_date") < F.add_months(F.lit(first), OUTLOOK_MONTHS), F.trunc("end_date", "month"))
    ending = counted.groupBy(ends.alias("ends")).agg(
        zero_if_null(F.sum("revenue_mrr_amount"), MONEY_SUM).alias("expiring_mrr"),
        zero_if_null(F.sum(F.when(F.col("auto_renew_flag"), F.col("revenue_mrr_amount"))), MONEY_SUM).alias("auto_renew_mrr"),
        F.count_distinct("account_id").alias("expiring_accounts"),
    )
    calendar = subscriptions.sparkSession.range(1).select(F.explode(months).alias("month_date"))
    balance = calendar.join(ending, F.col("month_date") == F.col("ends"), "full")
    # At most one row for each month and one for all that lasts longer.
    everything, before = Window.partitionBy(), Window.orderBy(F.asc_nulls_last("month_date")).rowsBetween(Window.unboundedPreceding, -1)
    left = zero_if_null(F.sum("expiring_mrr").over(everything), MONEY_SUM) - zero_if_null(F.sum("expiring_mrr").over(before), MONEY_SUM)
    return balance.select(
        "month_date", left.cast(MONEY_SUM).alias("committed_mrr"),
        zero_if_null("expiring_mrr", MONEY_SUM).alias("expiring_mrr"), zero_if_null("auto_renew_mrr", MONEY_SUM).alias("auto_renew_mrr"),
        zero_if_null("expiring_accounts", T.LongType()).alias("expiring_accounts"),
    ).where(F.col("month_date").isNotNull()).orderBy("month_date")
