"""Analyses built on the MRR waterfall: segments, retention, cohorts, rankings.

Inputs are the datasets of :mod:`revbridge.operators.revenue`.  Reports that
count accounts once per month take ``account_months`` (one row per distinct
account and month, see ``RevenueModel.account_months``).  Every report
aggregates with map-side partial aggregation; per-month windows only ever see
one row per month, and the per-month top-k keeps a partial top-k before its
shuffle, so no task holds all accounts of a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import months_between_whole, zero_if_null
from revbridge.operators.accounts import churn_totals
from revbridge.operators.revenue import BRIDGE_NAMES, BRIDGE_TYPES, latest_churn_per_month
from revbridge.schemas import MONEY_SUM
from revbridge.settings import DEFAULT_END_MONTH, DEFAULT_START_MONTH

SEGMENT_COLUMNS = ("industry", "country", "signup_plan_tier", "referral_source")


def _ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast(T.DoubleType()) / denominator.cast(T.DoubleType()))


def waterfall_by_segment(detail: DataFrame, segments=SEGMENT_COLUMNS) -> DataFrame:
    """The bridge per segment column, segment value and month.

    Each detail row is fanned out once per segment column inside the scan
    stage, so the detail is read once for all segmentations.
    """
    fanned = detail.select(
        "account_id", "month_date", "prior_mrr", "current_mrr", "mrr_delta", "movement_type",
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("segment_column"), F.col(s).cast("string").alias("segment_value"))
            for s in segments
        ])).alias("seg"),
    ).select("seg.segment_column", "seg.segment_value", "*").drop("seg")
    amounts = [
        zero_if_null(F.sum(F.when(F.col("movement_type") == t, F.col("mrr_delta"))), MONEY_SUM)
        .alias(f"{BRIDGE_NAMES[t]}_mrr")
        for t in BRIDGE_TYPES
    ]
    return fanned.groupBy("segment_column", "segment_value", "month_date").agg(
        zero_if_null(F.sum("prior_mrr"), MONEY_SUM).alias("beginning_mrr"),
        *amounts,
        zero_if_null(F.sum("current_mrr"), MONEY_SUM).alias("ending_mrr"),
        F.count_distinct(F.when(F.col("current_mrr") > 0, F.col("account_id"))).alias("active_accounts"),
    )


def monthly_retention_rates(monthly: DataFrame, changes: DataFrame) -> DataFrame:
    """Logo churn, gross revenue churn and net revenue retention per month.

    ``changes`` holds the movement rows (every listing of an account); an
    account is paying at the start of a month when any of its rows has
    positive prior MRR.
    """
    paying = changes.groupBy("month_date").agg(
        F.count_distinct(F.when(F.col("prior_mrr") > 0, F.col("account_id"))).alias("paying_at_start"))
    rates = monthly.join(paying, "month_date", "left")
    start = F.col("beginning_mrr")
    return rates.select(
        "month_date",
        zero_if_null("paying_at_start", T.LongType()).alias("paying_at_start"),
        _ratio(F.col("churned_account_count"), F.col("paying_at_start")).alias("logo_churn_rate"),
        _ratio(-(F.col("churned_mrr") + F.col("contraction_mrr")), start).alias("gross_revenue_churn_rate"),
        _ratio(start + F.col("expansion_mrr") + F.col("contraction_mrr") + F.col("churned_mrr"), start)
        .alias("net_revenue_retention"),
    )


def first_revenue_cohorts(account_months: DataFrame) -> DataFrame:
    """Accounts grouped by first paying month, followed through every later month.

    The grid is dense, so every cohort account has a row in every month from
    its cohort month on and the cohort size is the row count of a group.
    """
    first_paid = F.min(F.when(F.col("mrr") > 0, F.col("month_date"))).over(Window.partitionBy("account_id"))
    cohorts = account_months.select("account_id", "month_date", "mrr", first_paid.alias("cohort_month"))
    return (
        cohorts.where(F.col("cohort_month").isNotNull() & (F.col("month_date") >= F.col("cohort_month")))
        .groupBy("cohort_month", "month_date")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.count_if(F.col("mrr") > 0).alias("active_accounts"),
            zero_if_null(F.sum("mrr"), MONEY_SUM).alias("cohort_mrr"),
        )
        .select(
            "cohort_month", "month_date",
            months_between_whole("month_date", "cohort_month").alias("months_since"),
            "cohort_size", "active_accounts", "cohort_mrr",
        )
    )


def top_accounts_by_mrr(account_months: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-MRR paying accounts of each month, with their share of the month.

    The rank filter plans as a window group limit: each map task keeps its own
    top k per month before the shuffle.  Month totals have one row per window
    month, a bound set by the window, so they are broadcast.
    """
    paying = account_months.where(F.col("mrr") > 0).select("account_id", "month_date", "mrr")
    ranked = paying.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("month_date").orderBy(F.desc("mrr"), F.asc("account_id"))),
    ).where(F.col("rank") <= k)
    totals = paying.groupBy("month_date").agg(F.sum("mrr").alias("month_total"))
    return ranked.join(F.broadcast(totals), "month_date").select(
        "month_date",
        F.col("rank").cast(T.IntegerType()),
        "account_id",
        F.col("mrr").cast(MONEY_SUM),
        _ratio(F.col("mrr"), F.col("month_total")).alias("share_of_month"),
    )


def concurrent_subscriptions_monthly(account_months: DataFrame) -> DataFrame:
    """Accounts holding two or more active subscriptions, and the MRR they carry."""
    concurrent = F.col("active_subscription_count") >= 2
    return account_months.groupBy("month_date").agg(
        F.count_if(F.col("active_subscription_count") >= 1).alias("accounts_with_subscriptions"),
        F.count_if(concurrent).alias("concurrent_accounts"),
        zero_if_null(F.sum(F.when(concurrent, F.col("mrr"))), MONEY_SUM).alias("concurrent_mrr"),
        zero_if_null(F.sum("mrr"), MONEY_SUM).alias("total_mrr"),
    )


def account_window_revenue(account_months: DataFrame) -> DataFrame:
    """Window revenue, paying months, mean paying MRR and first/last paying month per account."""
    paying = F.col("mrr") > 0
    per_account = account_months.groupBy("account_id").agg(
        zero_if_null(F.sum("mrr"), MONEY_SUM).alias("window_revenue"),
        F.count_if(paying).alias("paying_months"),
        F.sum(F.when(paying, F.col("mrr"))).alias("paying_revenue"),
        F.min(F.when(paying, F.col("month_date"))).alias("first_paying_month"),
        F.max(F.when(paying, F.col("month_date"))).alias("last_paying_month"),
    )
    mean = F.round(F.col("paying_revenue") / F.col("paying_months"), 2).cast(MONEY_SUM)
    return per_account.select(
        "account_id", "window_revenue", F.col("paying_months").cast(T.LongType()),
        F.when(F.col("paying_months") > 0, mean).alias("avg_paying_mrr"),
        "first_paying_month", "last_paying_month",
    )


def movement_transition_matrix(account_months: DataFrame, start_month: dt.date) -> DataFrame:
    """Accounts moving from one movement type to another, per month after the first."""
    previous = F.lag("movement_type").over(Window.partitionBy("account_id").orderBy("month_date"))
    return (
        account_months.select("account_id", "month_date", previous.alias("from_type"),
                              F.col("movement_type").alias("to_type"))
        .where(F.col("month_date") > F.lit(start_month))
        .groupBy("month_date", "from_type", "to_type")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def reactivation_gaps(account_months: DataFrame) -> DataFrame:
    """For each reactivation: the last churn before it, months away and MRR lost then."""
    earlier = Window.partitionBy("account_id").orderBy("month_date").rowsBetween(Window.unboundedPreceding, -1)
    is_churn = F.col("movement_type") == "churn"
    last_churn = F.last(F.when(is_churn, F.col("month_date")), ignorenulls=True).over(earlier)
    lost = F.last(F.when(is_churn, F.col("prior_mrr")), ignorenulls=True).over(earlier)
    return (
        account_months.select("account_id", "month_date", "current_mrr", "movement_type",
                              last_churn.alias("last_churn_month"), lost.alias("mrr_before_churn"))
        .where(F.col("movement_type") == "reactivation")
        .select(
            "account_id", "month_date", "current_mrr", "last_churn_month",
            months_between_whole("month_date", "last_churn_month").alias("months_away"),
            F.col("mrr_before_churn").cast(MONEY_SUM),
        )
    )


def upgrade_flag_vs_expansion(account_months: DataFrame) -> DataFrame:
    """Agreement of source upgrade/downgrade flags with derived expansion/contraction.

    ``account_months`` has one row per distinct account and month, with its
    flag counts and its movement against the month before.
    """
    expansion = F.col("movement_type") == "expansion"
    contraction = F.col("movement_type") == "contraction"
    upgraded = F.col("upgrade_event_count") > 0
    downgraded = F.col("downgrade_event_count") > 0
    conditions = {
        "expansion_accounts": expansion,
        "expansion_with_upgrade": expansion & upgraded,
        "upgrade_without_expansion": upgraded & ~expansion,
        "contraction_accounts": contraction,
        "contraction_with_downgrade": contraction & downgraded,
        "downgrade_without_contraction": downgraded & ~contraction,
    }
    return account_months.groupBy("month_date").agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])


PERCENTILE_ACCURACY = 10000


def mrr_distribution_percentiles(account_months: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles, 90th and 99th percentile of paying accounts' MRR per month.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    map-side; with the default accuracy the rank error is at most n/accuracy.
    """
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    pct = F.percentile_approx("mrr", qs, accuracy)
    return (
        account_months.where(F.col("mrr") > 0)
        .groupBy("month_date")
        .agg(F.count(F.lit(1)).alias("paying_accounts"), pct.alias("p"))
        .select(
            "month_date", "paying_accounts",
            *[F.col("p")[i].cast(MONEY_SUM).alias(f"p{int(q * 100)}_mrr") for i, q in enumerate(qs)],
        )
    )


def refund_reconciliation(account_ids: DataFrame, churn_events: DataFrame, start_month=DEFAULT_START_MONTH,
                          end_month=DEFAULT_END_MONTH) -> DataFrame:
    """All-time refunds of each account against those that the waterfall detail shows.

    The detail shows the refund of a month's latest event.  Both sides are computed from the churn events for
    distinct ``account_ids``, so an account listed twice counts once and no account-month grid is needed.
    """
    known = churn_events.join(account_ids, "account_id", "left_semi")
    dimension = churn_totals(known)
    visible = latest_churn_per_month(known, start_month, end_month).groupBy("account_id").agg(
        F.sum("churn_refund_amount_usd").alias("detail_refund"))
    return dimension.join(visible, "account_id", "left").select(
        "account_id",
        zero_if_null("total_refunded_usd", MONEY_SUM).alias("dimension_refund"),
        zero_if_null("detail_refund", MONEY_SUM).alias("detail_refund"),
        (zero_if_null("total_refunded_usd", MONEY_SUM) - zero_if_null("detail_refund", MONEY_SUM)).cast(MONEY_SUM)
        .alias("hidden_refund"),
    )


def churn_reason_monthly(churn_events: DataFrame) -> DataFrame:
    """Logged churn events per month and reason (staged events: feedback already trimmed)."""
    return (
        churn_events.where(F.col("churn_date").isNotNull())
        .groupBy(F.trunc("churn_date", "month").alias("month_date"), "reason_code")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("account_id").alias("account_count"),
            zero_if_null(F.sum("refund_amount_usd"), MONEY_SUM).alias("total_refund_usd"),
            F.count_if(F.col("feedback_text").isNotNull()).alias("events_with_feedback"),
        )
    )


def churn_event_movement_match(changes: DataFrame, churn_events: DataFrame, spine: DataFrame,
                               start_month: dt.date, end_month: dt.date) -> DataFrame:
    """Reconcile logged churn events with MRR-derived churn, per window month.

    Movements and events are summed up to one row per account and month that
    records whether it has churn, another movement, or an event in the month or
    the one before.  An event month without any movement is of an unknown account.
    """
    event_months = (
        churn_events.where(F.col("churn_date").isNotNull())
        .select("account_id", F.trunc("churn_date", "month").alias("month_date"))
        .where(F.col("month_date").between(F.add_months(F.lit(start_month), -1), F.lit(end_month)))
        .distinct()
    )
    is_churn = F.col("movement_type") == "churn"
    moves = changes.select("account_id", "month_date", is_churn.alias("churn"), (~is_churn).alias("other"))
    same = event_months.withColumn("event_same", F.lit(True))
    prior = event_months.select("account_id", F.add_months("month_date", 1).alias("month_date"), F.lit(True).alias("event_prior"))
    marks = moves.unionByName(same, allowMissingColumns=True).unionByName(prior, allowMissingColumns=True)
    any_of = lambda name: F.coalesce(F.bool_or(name), F.lit(False)).alias(name)
    per_account = marks.groupBy("account_id", "month_date").agg(*map(any_of, ("churn", "other", "event_same", "event_prior")))
    churn, other, has_same, has_prior = (F.col(c) for c in ("churn", "other", "event_same", "event_prior"))
    matched = per_account.groupBy("month_date").agg(
        F.count_if(churn).alias("churn_movements"),
        F.count_if(churn & has_same).alias("churn_with_event_same_month"),
        F.count_if(churn & has_prior & ~has_same).alias("churn_with_event_prior_month"),
        F.count_if(has_same & other).alias("event_months_not_churn"),
        F.count_if(has_same & ~churn & ~other).alias("event_months_unknown_account"),
    )
    return (
        spine.join(matched, "month_date", "left")
        .select(
            "month_date",
            *[zero_if_null(c, T.LongType()).alias(c) for c in (
                "churn_movements", "churn_with_event_same_month", "churn_with_event_prior_month",
                "event_months_not_churn", "event_months_unknown_account")],
        )
    )


def mrr_waterfall_quarterly(monthly: DataFrame) -> DataFrame:
    """The bridge per calendar quarter: opening of its first month, summed movements, closing of its last.

    Movement amounts and counts add up over the quarter's months (an account
    moving twice counts twice); beginning and ending MRR are the first month's
    beginning and the last month's ending, so the quarterly bridge reconciles
    whenever the monthly one does.  Built from the monthly bridge, which has
    one row per month.
    """
    quarter = F.trunc("month_date", "quarter").alias("quarter_start")
    amounts = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "reactivation_mrr", "net_new_mrr"]
    counts = ["new_account_count", "expansion_account_count", "contraction_account_count",
              "churned_account_count", "reactivation_account_count"]
    first = F.min(F.struct("month_date", "beginning_mrr"))
    last = F.max(F.struct("month_date", "ending_mrr", "ending_active_account_count"))
    return (
        monthly.groupBy(quarter)
        .agg(first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("months"),
             *[F.sum(c).cast(MONEY_SUM).alias(c) for c in amounts],
             *[F.sum(c).cast(T.LongType()).alias(c) for c in counts])
        .select(
            "quarter_start", F.col("months").cast(T.LongType()).alias("months"),
            F.col("first.beginning_mrr").alias("beginning_mrr"),
            *amounts[:5], *counts, "net_new_mrr",
            F.col("last.ending_mrr").alias("ending_mrr"),
            F.col("last.ending_active_account_count").alias("ending_active_account_count"),
        )
        .orderBy("quarter_start")
    )
