"""Staging: fix each raw extract's column list and types; keep every row.

Staging is a projection: it never filters, deduplicates or reorders rows, so it
plans as part of the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import surrogate_key, trim_blank_to_null
from revbridge.schemas import MONEY


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """Rename the signup attributes (plan tier, seats, churn flag)."""
    return accounts.select(
        F.col("account_id").cast("string"),
        F.col("account_name").cast("string"),
        F.col("industry").cast("string"),
        F.col("country").cast("string"),
        F.col("signup_date").cast(T.DateType()),
        F.col("referral_source").cast("string"),
        F.col("plan_tier").cast("string").alias("signup_plan_tier"),
        F.col("seats").cast(T.LongType()).alias("signup_seats"),
        F.col("is_trial").cast(T.BooleanType()),
        F.col("churn_flag").cast(T.BooleanType()).alias("has_ever_churned"),
    )


def revenue_amount(is_trial: str = "is_trial", amount: str = "mrr_amount"):
    """Recognised MRR of a subscription: 0.00 for trials, else its amount.

    A NULL trial flag counts as paying; a NULL amount stays NULL.
    """
    return F.when(F.col(is_trial), F.lit(0).cast(MONEY)).otherwise(F.col(amount).cast(MONEY))


def stage_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Typed subscriptions plus ``revenue_mrr_amount`` (zero for trials)."""
    typed = subscriptions.select(
        F.col("subscription_id").cast("string"),
        F.col("account_id").cast("string"),
        F.col("start_date").cast(T.DateType()),
        F.col("end_date").cast(T.DateType()),
        F.col("plan_tier").cast("string"),
        F.col("seats").cast(T.LongType()),
        F.col("mrr_amount").cast(MONEY),
        F.col("arr_amount").cast(MONEY),
        F.col("is_trial").cast(T.BooleanType()),
        F.col("upgrade_flag").cast(T.BooleanType()),
        F.col("downgrade_flag").cast(T.BooleanType()),
        F.col("churn_flag").cast(T.BooleanType()),
        F.col("billing_frequency").cast("string"),
        F.col("auto_renew_flag").cast(T.BooleanType()),
    )
    return typed.withColumn("revenue_mrr_amount", revenue_amount())


USAGE_KEY_COLUMNS = ("usage_id", "subscription_id", "usage_date", "feature_name", "usage_count")


def stage_feature_usage(feature_usage: DataFrame) -> DataFrame:
    """Typed usage with a surrogate ``usage_pk``, because ``usage_id`` collides."""
    typed = feature_usage.select(
        F.col("usage_id").cast("string"),
        F.col("subscription_id").cast("string"),
        F.col("usage_date").cast(T.DateType()),
        F.col("feature_name").cast("string"),
        F.col("usage_count").cast(T.LongType()),
        F.col("usage_duration_secs").cast(T.LongType()),
        F.col("error_count").cast(T.LongType()),
        F.col("is_beta_feature").cast(T.BooleanType()),
    )
    return typed.select(surrogate_key(*USAGE_KEY_COLUMNS).alias("usage_pk"), "*")


def stage_support_tickets(support_tickets: DataFrame) -> DataFrame:
    """Zone-less timestamps and ``is_resolved`` (closed at all, whatever the order)."""
    return support_tickets.select(
        F.col("ticket_id").cast("string"),
        F.col("account_id").cast("string"),
        F.col("submitted_at").cast(T.TimestampNTZType()),
        F.col("closed_at").cast(T.TimestampNTZType()),
        F.col("resolution_time_hours").cast(T.DoubleType()),
        F.col("priority").cast("string"),
        F.col("first_response_time_minutes").cast(T.LongType()),
        F.col("satisfaction_score").cast(T.DoubleType()),
        F.col("escalation_flag").cast(T.BooleanType()),
        F.col("closed_at").isNotNull().alias("is_resolved"),
    )


def stage_churn_events(churn_events: DataFrame) -> DataFrame:
    """Typed churn events; feedback trimmed of edge spaces, blanks to NULL."""
    return churn_events.select(
        F.col("churn_event_id").cast("string"),
        F.col("account_id").cast("string"),
        F.col("churn_date").cast(T.DateType()),
        F.col("reason_code").cast("string"),
        F.col("refund_amount_usd").cast(MONEY),
        F.col("preceding_upgrade_flag").cast(T.BooleanType()),
        F.col("preceding_downgrade_flag").cast(T.BooleanType()),
        F.col("is_reactivation").cast(T.BooleanType()),
        trim_blank_to_null("feedback_text").alias("feedback_text"),
    )
