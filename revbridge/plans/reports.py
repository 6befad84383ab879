"""Report jobs: each takes ``(spark, location)`` and returns a lazy DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import union_all
from revbridge.operators import board_reports as board
from revbridge.operators import churn_risk, health, monitoring, plan_history
from revbridge.operators import revenue_reports as rr
from revbridge.operators import subscription_reports as sr
from revbridge.operators import support_reports as tr
from revbridge.operators import usage_reports as ur
from revbridge.plans.model import RevenueModel
from revbridge.settings import as_date


def waterfall_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """The bridge per industry, country, signup plan tier and referral source."""
    return rr.waterfall_by_segment(RevenueModel.load(spark, location).mrr_waterfall_detail)


def monthly_retention_rates(spark: SparkSession, location: str) -> DataFrame:
    """Logo churn, gross revenue churn and net revenue retention per month."""
    m = RevenueModel.load(spark, location)
    return rr.monthly_retention_rates(m.mrr_waterfall_monthly, m.account_mrr_changes)


def first_revenue_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Accounts by first paying month, with active accounts and MRR in every later month."""
    return rr.first_revenue_cohorts(RevenueModel.load(spark, location).account_months)


def top_accounts_by_mrr(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k highest-MRR accounts of each month with their share of the month."""
    return rr.top_accounts_by_mrr(RevenueModel.load(spark, location).account_months, k)


def concurrent_subscriptions_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Accounts holding two or more active subscriptions, and their MRR."""
    return rr.concurrent_subscriptions_monthly(RevenueModel.load(spark, location).account_months)


def account_window_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Revenue over the window per account: total, paying months, mean, first and last."""
    return rr.account_window_revenue(RevenueModel.load(spark, location).account_months)


def movement_transition_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Accounts moving from one movement type to another, per month."""
    m = RevenueModel.load(spark, location)
    return rr.movement_transition_matrix(m.account_months, m.start_month)


def reactivation_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Each reactivation with the last churn before it, months away and MRR lost then."""
    return rr.reactivation_gaps(RevenueModel.load(spark, location).account_months)


def upgrade_flag_vs_expansion(spark: SparkSession, location: str) -> DataFrame:
    """How far source upgrade/downgrade flags agree with derived expansion/contraction."""
    return rr.upgrade_flag_vs_expansion(RevenueModel.load(spark, location).account_months)


def mrr_distribution_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate MRR quartiles, 90th and 99th percentile of paying accounts."""
    return rr.mrr_distribution_percentiles(RevenueModel.load(spark, location).account_months)


def refund_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """All-time refunds in the dimension against refunds visible in the detail."""
    m = RevenueModel.load(spark, location)
    return rr.refund_reconciliation(m.account_ids, m.stg_churn_events, m.start_month, m.end_month)


def churn_reason_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Logged churn events per month and reason, with accounts, refunds and feedback."""
    return rr.churn_reason_monthly(RevenueModel.load(spark, location).stg_churn_events)


def churn_event_movement_match(spark: SparkSession, location: str) -> DataFrame:
    """Logged churn events against MRR-derived churn, per window month."""
    m = RevenueModel.load(spark, location)
    return rr.churn_event_movement_match(m.account_mrr_changes, m.stg_churn_events, m.month_spine,
                                         m.start_month, m.end_month)


def plan_tier_mix_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Active, paying and trial subscriptions and their MRR per plan tier and month."""
    return sr.plan_tier_mix(RevenueModel.load(spark, location).subscription_months)


def feature_adoption_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Per feature and month: adopting accounts, usage events, errors, beta flag."""
    m = RevenueModel.load(spark, location)
    return ur.feature_adoption_monthly(m.raw.feature_usage, m.raw.subscriptions)


def approx_feature_reach(spark: SparkSession, location: str) -> DataFrame:
    """Per feature and month: estimated distinct accounts (HyperLogLog) and usage events."""
    m = RevenueModel.load(spark, location)
    return ur.approx_feature_reach(m.raw.feature_usage, m.raw.subscriptions)


def late_usage_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Per usage month: rows and events loaded more than two days after their day."""
    return ur.late_usage_arrivals(RevenueModel.load(spark, location).raw.feature_usage)


def usage_id_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Repeated usage ids: rows, distinct events, collision flag and exact copies."""
    return ur.usage_id_collisions(RevenueModel.load(spark, location).raw.feature_usage)


def usage_outside_subscription(spark: SparkSession, location: str) -> DataFrame:
    """Usage on days its subscription was not active, or of unknown subscriptions."""
    m = RevenueModel.load(spark, location)
    return ur.usage_outside_subscription(m.raw.feature_usage, m.raw.subscriptions)


def ticket_monthly_service(spark: SparkSession, location: str) -> DataFrame:
    """Support service levels per submission month and priority."""
    return tr.ticket_monthly_service(RevenueModel.load(spark, location).stg_support_tickets)


def ticket_resolution_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reported resolution hours."""
    return tr.ticket_resolution_quantiles(RevenueModel.load(spark, location).stg_support_tickets)


def ticket_resolution_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Closed tickets whose reported hours disagree with their timestamps."""
    return tr.ticket_resolution_mismatch(RevenueModel.load(spark, location).stg_support_tickets)


def subscription_renewal_chains(spark: SparkSession, location: str) -> DataFrame:
    """Each subscription with the chain of touching episodes it belongs to."""
    return sr.renewal_chains(RevenueModel.load(spark, location).stg_subscriptions)


def trial_conversion(spark: SparkSession, location: str) -> DataFrame:
    """Each trial with whether and when the account started paying."""
    return sr.trial_conversion(RevenueModel.load(spark, location).stg_subscriptions)


def subscription_interval_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Subscription rows the revenue logic silently mishandles, per anomaly."""
    m = RevenueModel.load(spark, location)
    return sr.subscription_interval_anomalies(m.stg_subscriptions, m.stg_accounts)


def arr_mrr_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Subscriptions whose annual amount is not twelve times the monthly amount."""
    return sr.arr_mrr_mismatch(RevenueModel.load(spark, location).stg_subscriptions)


def account_month_activity(spark: SparkSession, location: str) -> DataFrame:
    """Account-month table of MRR movement, product usage and support activity."""
    m = RevenueModel.load(spark, location)
    return health.account_month_activity(m.account_months, m.feature_usage_monthly, m.stg_support_tickets)


# Default run date of the data-derived window: the day after the extracts' last activity.
DEFAULT_RUN_DATE = dt.date(2025, 2, 1)


def window_bounds(accounts: DataFrame, run_date) -> DataFrame:
    """Reporting window from the data: first signup month to the last full month before ``run_date``."""
    run = as_date(run_date)
    last_full = F.add_months(F.trunc(F.lit(run), "month"), -1)
    return accounts.agg(F.min("signup_date").alias("first_signup")).select(
        F.trunc("first_signup", "month").alias("start_month"), last_full.alias("end_month"))


def window_bounds_from_data(spark: SparkSession, location: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Reporting window from the data: first signup month to the last full month."""
    return window_bounds(RevenueModel.load(spark, location).raw.accounts, run_date)


# Default as-of time of the freshness report: midnight after the extracts' last activity.
DEFAULT_AS_OF = dt.datetime(2025, 2, 1, 0, 0, 0)

FRESHNESS_FIELDS = (
    ("accounts", "signup_date"),
    ("feature_usage", "loaded_at"),
    ("support_tickets", "submitted_at"),
)


def freshness(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Latest value of each raw table's load field and its age in hours at ``as_of``."""
    as_of_ts = F.lit(as_of).cast(T.TimestampNTZType())
    frames = [
        tables[t].agg(F.max(F.col(c).cast(T.TimestampNTZType())).alias("latest_loaded"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("load_field"), "latest_loaded")
        for t, c in FRESHNESS_FIELDS
    ]
    out = union_all(frames)
    age = F.expr("timestampdiff(MICROSECOND, latest_loaded, as_of)") / F.lit(3_600_000_000.0)
    return out.withColumn("as_of", as_of_ts).select(
        "table_name", "load_field", "latest_loaded", age.alias("age_hours"))


def source_freshness_check(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest load value of each raw table and its age in hours at ``as_of``."""
    return freshness(RevenueModel.load(spark, location).raw.as_dict(), as_of)


def churn_risk_model(spark: SparkSession, location: str, holdout_months: int = 6) -> DataFrame:
    """Churn-or-contraction risk for every paying account-month, from a model judged on held-out months."""
    m = RevenueModel.load(spark, location)
    activity = health.account_month_activity(m.account_months, m.feature_usage_monthly, m.stg_support_tickets)
    known = churn_risk.with_month_end_facts(activity, m.stg_support_tickets, m.stg_churn_events)
    return churn_risk.churn_risk_scores(known, holdout_months)


def mrr_volume_monitor(spark: SparkSession, location: str) -> DataFrame:
    """Bridge figures per month against their trailing baseline, with suspicious months flagged."""
    return monitoring.mrr_volume_monitor(RevenueModel.load(spark, location).mrr_waterfall_monthly)


def mrr_waterfall_quarterly(spark: SparkSession, location: str) -> DataFrame:
    """The MRR bridge per calendar quarter of the reporting window, in quarter order."""
    return rr.mrr_waterfall_quarterly(RevenueModel.load(spark, location).mrr_waterfall_monthly)


def account_health_score(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, usage and support scores of every paying account and month, naming the weakest."""
    m = RevenueModel.load(spark, location)
    days = health.usage_day_bits(m.raw.feature_usage, m.raw.subscriptions)
    return health.account_health_score(m.account_months, days, m.stg_support_tickets)


def activity_before_movements(spark: SparkSession, location: str) -> DataFrame:
    """Usage and support activity in the six months before accounts churn, shrink, grow or stay."""
    return health.activity_before_movements(account_month_activity(spark, location))


# Default balance date of the outlook: the last day of the default reporting window.
DEFAULT_OUTLOOK_DATE = dt.date(2024, 12, 31)


def committed_revenue_outlook(spark: SparkSession, location: str, as_of=DEFAULT_OUTLOOK_DATE) -> DataFrame:
    """MRR under contract in each of the twelve months after ``as_of``, what runs out and what renews by itself."""
    m = RevenueModel.load(spark, location)
    return sr.committed_revenue_outlook(m.stg_subscriptions, m.stg_accounts, as_of)


def net_revenue_retention_by_cohort(spark: SparkSession, location: str) -> DataFrame:
    """What each first-revenue cohort pays after 3, 6 and 12 months, as a share of what it paid at first."""
    return board.net_revenue_retention_by_cohort(first_revenue_cohorts(spark, location))


def arr_bridge_annual(spark: SparkSession, location: str) -> DataFrame:
    """The bridge per calendar year in annual recurring revenue."""
    m = RevenueModel.load(spark, location)
    return board.arr_bridge_annual(m.stg_subscriptions, m.account_ids, m.start_month, m.end_month)


def mrr_change_drivers(spark: SparkSession, location: str) -> DataFrame:
    """The contracts behind each month's movements: added, renewed, replaced or lost."""
    m = RevenueModel.load(spark, location)
    return board.mrr_change_drivers(m.stg_subscriptions, m.account_months, m.start_month, m.end_month)


def mrr_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Account-months whose MRR or movement changed because subscriptions were corrected."""
    m = RevenueModel.load(spark, location)
    return board.mrr_restatement(m.stg_subscriptions, m.account_ids, m.start_month, m.end_month)


def early_feature_retention(spark: SparkSession, location: str) -> DataFrame:
    """Twelve-month retention of new accounts by the features they used in their first three months."""
    m = RevenueModel.load(spark, location)
    return board.early_feature_retention(m.account_months, m.raw.feature_usage, m.raw.subscriptions, m.start_month, m.end_month)


def account_plan_history(spark: SparkSession, location: str) -> DataFrame:
    """The plan each account was on, as periods of days that never overlap."""
    return plan_history.account_plan_history(RevenueModel.load(spark, location).raw.subscriptions)
