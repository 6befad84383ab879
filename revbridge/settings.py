"""Project-wide constants: reporting window, raw table names, accepted values."""

from __future__ import annotations

import datetime as dt

# Default reporting window: first and last month (first days), both inclusive.
DEFAULT_START_MONTH = dt.date(2023, 1, 1)
DEFAULT_END_MONTH = dt.date(2024, 12, 1)

# The five raw extracts, in load order.
RAW_TABLES = ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events")

# Accepted values of the enumerated columns (compared exactly, case and spaces count).
PLAN_TIERS = ("Basic", "Pro", "Enterprise")
BILLING_FREQUENCIES = ("monthly", "annual")
TICKET_PRIORITIES = ("low", "medium", "high", "urgent")

# Movement types of an account-month, in classification order.
MOVEMENT_TYPES = ("no_activity", "new", "reactivation", "churn", "expansion", "contraction", "retained")

# Absolute tolerance of the waterfall identity checks.
RECONCILE_TOLERANCE = "0.01"

# The five stored marts.
MART_NAMES = (
    "dim_accounts",
    "fct_mrr_waterfall",
    "fct_mrr_waterfall_monthly",
    "fct_support_tickets",
    "fct_feature_usage_monthly",
)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_window(start_month: dt.date | str, end_month: dt.date | str) -> tuple[dt.date, dt.date]:
    """Validate a reporting window: first-of-month bounds with start <= end."""
    start, end = as_date(start_month), as_date(end_month)
    if start.day != 1 or end.day != 1:
        raise ValueError(f"window bounds must be first days of months, got {start} and {end}")
    if start > end:
        raise ValueError(f"window start {start} lies after its end {end}")
    return start, end


def window_month_count(start_month: dt.date, end_month: dt.date) -> int:
    """Number of months in an inclusive window."""
    return (end_month.year - start_month.year) * 12 + end_month.month - start_month.month + 1
