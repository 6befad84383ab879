"""Jobs returning each dataset of the model from a folder of raw tables.

Each job takes ``(spark, location)`` plus optional window bounds and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revbridge.plans.model import RevenueModel
from revbridge.settings import DEFAULT_END_MONTH, DEFAULT_START_MONTH


def _model(spark, location, start_month, end_month) -> RevenueModel:
    return RevenueModel.load(spark, location, start_month, end_month)


def staged_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Raw accounts with fixed columns and types; signup attributes renamed; every row kept."""
    return _model(spark, location, DEFAULT_START_MONTH, DEFAULT_END_MONTH).stg_accounts


def staged_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    """Raw subscriptions typed, plus revenue MRR that is zero for trials."""
    return _model(spark, location, DEFAULT_START_MONTH, DEFAULT_END_MONTH).stg_subscriptions


def staged_feature_usage(spark: SparkSession, location: str) -> DataFrame:
    """Raw usage typed, with a surrogate key because source usage ids collide."""
    return _model(spark, location, DEFAULT_START_MONTH, DEFAULT_END_MONTH).stg_feature_usage


def staged_support_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Raw tickets with zone-less timestamps and a resolved flag."""
    return _model(spark, location, DEFAULT_START_MONTH, DEFAULT_END_MONTH).stg_support_tickets


def staged_churn_events(spark: SparkSession, location: str) -> DataFrame:
    """Raw churn events typed, feedback trimmed of edge spaces and blanks nulled."""
    return _model(spark, location, DEFAULT_START_MONTH, DEFAULT_END_MONTH).stg_churn_events


def subscription_months(spark: SparkSession, location: str, start_month=DEFAULT_START_MONTH,
                        end_month=DEFAULT_END_MONTH) -> DataFrame:
    """Each subscription row expanded to the window months it is active in."""
    return _model(spark, location, start_month, end_month).subscription_months


def account_monthly_mrr(spark: SparkSession, location: str, start_month=DEFAULT_START_MONTH,
                        end_month=DEFAULT_END_MONTH) -> DataFrame:
    """Dense account-by-month MRR grid with active, upgrade and downgrade counts."""
    return _model(spark, location, start_month, end_month).account_monthly_mrr


def account_mrr_changes(spark: SparkSession, location: str, start_month=DEFAULT_START_MONTH,
                        end_month=DEFAULT_END_MONTH) -> DataFrame:
    """Every account-month's change against the month before, classified."""
    return _model(spark, location, start_month, end_month).account_mrr_changes


def dim_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Account dimension: signup attributes, current plan, all-time churn and support totals."""
    return _model(spark, location, DEFAULT_START_MONTH, DEFAULT_END_MONTH).dim_accounts


def mrr_waterfall_detail(spark: SparkSession, location: str, start_month=DEFAULT_START_MONTH,
                         end_month=DEFAULT_END_MONTH) -> DataFrame:
    """Movements with account attributes and the month's latest churn event."""
    return _model(spark, location, start_month, end_month).mrr_waterfall_detail


def mrr_waterfall_monthly(spark: SparkSession, location: str, start_month=DEFAULT_START_MONTH,
                          end_month=DEFAULT_END_MONTH) -> DataFrame:
    """The monthly MRR bridge, in month order."""
    return _model(spark, location, start_month, end_month).mrr_waterfall_monthly


def support_ticket_facts(spark: SparkSession, location: str) -> DataFrame:
    """Tickets with the account's industry, current plan and submission month."""
    return _model(spark, location, DEFAULT_START_MONTH, DEFAULT_END_MONTH).support_ticket_facts


def feature_usage_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Usage per account and month with usage: features, events, seconds, errors, beta use."""
    return _model(spark, location, DEFAULT_START_MONTH, DEFAULT_END_MONTH).feature_usage_monthly
