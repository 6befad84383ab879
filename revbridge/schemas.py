"""Declared schemas of the five raw extracts.

Ids are text, money is ``decimal(18,2)`` and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("account_id", T.StringType()),
    ("account_name", T.StringType()),
    ("industry", T.StringType()),
    ("country", T.StringType()),
    ("signup_date", T.DateType()),
    ("referral_source", T.StringType()),
    ("plan_tier", T.StringType()),
    ("seats", T.LongType()),
    ("is_trial", T.BooleanType()),
    ("churn_flag", T.BooleanType()),
)

SUBSCRIPTIONS = _schema(
    ("subscription_id", T.StringType()),
    ("account_id", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("plan_tier", T.StringType()),
    ("seats", T.LongType()),
    ("mrr_amount", MONEY),
    ("arr_amount", MONEY),
    ("is_trial", T.BooleanType()),
    ("upgrade_flag", T.BooleanType()),
    ("downgrade_flag", T.BooleanType()),
    ("churn_flag", T.BooleanType()),
    ("billing_frequency", T.StringType()),
    ("auto_renew_flag", T.BooleanType()),
)

FEATURE_USAGE = _schema(
    ("usage_id", T.StringType()),
    ("subscription_id", T.StringType()),
    ("usage_date", T.DateType()),
    ("feature_name", T.StringType()),
    ("usage_count", T.LongType()),
    ("usage_duration_secs", T.LongType()),
    ("error_count", T.LongType()),
    ("is_beta_feature", T.BooleanType()),
    ("loaded_at", T.TimestampNTZType()),
)

SUPPORT_TICKETS = _schema(
    ("ticket_id", T.StringType()),
    ("account_id", T.StringType()),
    ("submitted_at", T.TimestampNTZType()),
    ("closed_at", T.TimestampNTZType()),
    ("resolution_time_hours", T.DoubleType()),
    ("priority", T.StringType()),
    ("first_response_time_minutes", T.LongType()),
    ("satisfaction_score", T.DoubleType()),
    ("escalation_flag", T.BooleanType()),
)

CHURN_EVENTS = _schema(
    ("churn_event_id", T.StringType()),
    ("account_id", T.StringType()),
    ("churn_date", T.DateType()),
    ("reason_code", T.StringType()),
    ("refund_amount_usd", MONEY),
    ("preceding_upgrade_flag", T.BooleanType()),
    ("preceding_downgrade_flag", T.BooleanType()),
    ("is_reactivation", T.BooleanType()),
    ("feedback_text", T.StringType()),
)

RAW_SCHEMAS = {
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "feature_usage": FEATURE_USAGE,
    "support_tickets": SUPPORT_TICKETS,
    "churn_events": CHURN_EVENTS,
}

# First column of each raw table: the key used to identify a row in reports.
ROW_KEYS = {
    "accounts": "account_id",
    "subscriptions": "subscription_id",
    "feature_usage": "usage_id",
    "support_tickets": "ticket_id",
    "churn_events": "churn_event_id",
}
