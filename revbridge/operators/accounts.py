"""Account dimension, support ticket facts and monthly feature usage.

All per-account totals are aggregated before they are joined to the accounts
(map-side partial aggregation first), so the joins see at most one row per
account on the aggregated side.  The latest subscription is a ``max`` over a
struct rather than a ranked window, which also aggregates map-side and so
stays cheap for an account with very many subscriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import latest_per_key, month_of, zero_if_null
from revbridge.schemas import MONEY_SUM

DIM_COLUMNS = (
    "account_id", "account_name", "industry", "country", "signup_date", "referral_source",
    "signup_plan_tier", "signup_seats", "is_trial", "has_ever_churned", "current_plan_tier",
    "current_seats", "current_billing_frequency", "churn_event_count", "most_recent_churn_date",
    "total_refunded_usd", "ticket_count", "escalated_ticket_count", "avg_satisfaction_score",
)


def latest_subscription(subscriptions: DataFrame) -> DataFrame:
    """Each account's subscription with the latest start (NULL starts last).

    Ties on the start date go to the greater ``subscription_id`` as text.  The
    plan may have ended, be a trial or start after any reporting window.
    """
    top = latest_per_key(
        subscriptions.where(F.col("account_id").isNotNull()),
        ["account_id"],
        [F.col("start_date").isNotNull(), F.col("start_date"), F.col("subscription_id")],
        ["plan_tier", "seats", "billing_frequency"],
    )
    return top.select(
        "account_id",
        F.col("plan_tier").alias("current_plan_tier"),
        F.col("seats").alias("current_seats"),
        F.col("billing_frequency").alias("current_billing_frequency"),
    )


def churn_totals(churn_events: DataFrame) -> DataFrame:
    """All-time churn event count, latest churn date and refunds per account."""
    return churn_events.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("churn_event_count"),
        F.max("churn_date").alias("most_recent_churn_date"),
        F.sum("refund_amount_usd").alias("total_refunded_usd"),
    )


def support_totals(support_tickets: DataFrame) -> DataFrame:
    """All-time ticket count, escalations and mean satisfaction per account."""
    return support_tickets.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(F.col("escalation_flag")).alias("escalated_ticket_count"),
        F.avg("satisfaction_score").alias("avg_satisfaction_score"),
    )


def dim_accounts(accounts: DataFrame, subscriptions: DataFrame, churn_events: DataFrame,
                 support_tickets: DataFrame) -> DataFrame:
    """One row per staged account row: signup attributes, current plan, totals.

    Missing counts and refunds become 0; the mean score, latest churn date
    and current plan stay NULL when there is nothing to take them from.  The
    totals are merged, since three broadcasts of them would meet in the
    memory of the Spark driver.
    """
    return (
        accounts.join(latest_subscription(subscriptions).hint("merge"), "account_id", "left")
        .join(churn_totals(churn_events).hint("merge"), "account_id", "left")
        .join(support_totals(support_tickets).hint("merge"), "account_id", "left")
        .select(
            "account_id", "account_name", "industry", "country", "signup_date", "referral_source",
            "signup_plan_tier", "signup_seats", "is_trial", "has_ever_churned",
            "current_plan_tier", "current_seats", "current_billing_frequency",
            zero_if_null("churn_event_count", T.LongType()).alias("churn_event_count"),
            "most_recent_churn_date",
            zero_if_null("total_refunded_usd", MONEY_SUM).alias("total_refunded_usd"),
            zero_if_null("ticket_count", T.LongType()).alias("ticket_count"),
            zero_if_null("escalated_ticket_count", T.LongType()).alias("escalated_ticket_count"),
            "avg_satisfaction_score",
        )
    )


TICKET_FACT_COLUMNS = (
    "ticket_id", "account_id", "industry", "current_plan_tier", "submitted_at", "closed_at",
    "submitted_month", "resolution_time_hours", "priority", "first_response_time_minutes",
    "satisfaction_score", "escalation_flag", "is_resolved",
)


def account_context(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Industry and current plan per account row, for enriching facts."""
    return accounts.select("account_id", "industry").join(
        latest_subscription(subscriptions).select("account_id", "current_plan_tier").hint("merge"), "account_id", "left"
    )


def support_ticket_facts(tickets: DataFrame, context: DataFrame) -> DataFrame:
    """Staged tickets with the account's industry, current plan and submission month.

    ``context`` is :func:`account_context` (or the account dimension).  Tickets
    of unknown or NULL accounts are kept with NULL context.  The context grows
    with the number of accounts, so it is merged instead of being broadcast.
    """
    ctx = context.select("account_id", "industry", "current_plan_tier")
    return tickets.join(ctx.hint("merge"), "account_id", "left").select(
        "ticket_id", "account_id", "industry", "current_plan_tier", "submitted_at", "closed_at",
        month_of("submitted_at").alias("submitted_month"),
        "resolution_time_hours", "priority", "first_response_time_minutes", "satisfaction_score",
        "escalation_flag", "is_resolved",
    )


USAGE_MONTHLY_COLUMNS = (
    "account_id", "month_date", "distinct_features_used", "total_usage_events",
    "total_usage_duration_secs", "total_errors", "beta_usage_events",
)


def usage_by_subscription_feature(usage: DataFrame) -> DataFrame:
    """Usage pre-aggregated per subscription, month and feature.

    This runs before the join to subscriptions so that a subscription holding
    a large share of all usage rows is reduced map-side to one row per month
    and feature before any shuffle.
    """
    return usage.groupBy(
        "subscription_id", month_of("usage_date").alias("month_date"), "feature_name"
    ).agg(
        F.sum("usage_count").alias("usage_events"),
        F.sum("usage_duration_secs").alias("duration_secs"),
        F.sum("error_count").alias("errors"),
        F.sum(F.when(F.col("is_beta_feature"), F.col("usage_count")).otherwise(F.lit(0))).alias("beta_events"),
    )


def usage_monthly_from_partials(partials: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Roll per-subscription partials up to account and month.

    Usage of unknown subscriptions is dropped by the inner join; a
    subscription listed twice counts its usage twice.  Owners are merged, not
    broadcast: they are as many as the subscriptions.
    """
    owners = subscriptions.select("subscription_id", "account_id")
    return (
        partials.join(owners.hint("merge"), "subscription_id", "inner")
        .groupBy("account_id", "month_date")
        .agg(
            F.count_distinct("feature_name").alias("distinct_features_used"),
            F.sum("usage_events").cast(T.LongType()).alias("total_usage_events"),
            F.sum("duration_secs").cast(T.LongType()).alias("total_usage_duration_secs"),
            F.sum("errors").cast(T.LongType()).alias("total_errors"),
            F.sum("beta_events").cast(T.LongType()).alias("beta_usage_events"),
        )
    )


def feature_usage_monthly(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Monthly usage per account for months with usage (no window, no zero-fill)."""
    return usage_monthly_from_partials(usage_by_subscription_feature(usage), subscriptions)
