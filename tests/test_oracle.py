"""Each job equals an independent DuckDB statement of what it returns."""

import os

import pytest

from revbridge.operators import staging_sql
from revbridge.plans import checks, checks_sql, datasets, reports, reports_sql
from tests.compare import assert_same

CASES = {
    "stg_accounts": (datasets.staged_accounts, staging_sql.STAGED_ACCOUNTS),
    "stg_subscriptions": (datasets.staged_subscriptions, staging_sql.STAGED_SUBSCRIPTIONS),
    "stg_feature_usage": (datasets.staged_feature_usage, staging_sql.STAGED_FEATURE_USAGE),
    "stg_support_tickets": (datasets.staged_support_tickets, staging_sql.STAGED_SUPPORT_TICKETS),
    "stg_churn_events": (datasets.staged_churn_events, staging_sql.STAGED_CHURN_EVENTS),
    "dq_unique": (checks.dq_unique, checks_sql.DUPLICATE_KEYS),
    "dq_not_null": (checks.dq_not_null, checks_sql.NULL_KEYS),
    "dq_relationships": (checks.dq_relationships, checks_sql.ORPHAN_ROWS),
    "dq_accepted_values": (checks.dq_accepted_values, checks_sql.UNACCEPTED_VALUES),
}

REPORTS = (
    "churn_reason_monthly", "feature_adoption_monthly", "late_usage_arrivals",
    "usage_id_collisions", "usage_outside_subscription", "ticket_monthly_service", "ticket_resolution_mismatch",
    "subscription_renewal_chains", "trial_conversion", "subscription_interval_anomalies", "arr_mrr_mismatch",
    "window_bounds_from_data", "source_freshness_check",
)
CASES.update({name: (getattr(reports, name), getattr(reports_sql, name.upper())) for name in REPORTS})


def _folders(root):
    names = ["sf0.001"]
    if os.path.isdir(os.path.join(root, "odd")):
        names.append("odd")
    return names


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name):
    job, sql = CASES[name]
    for folder in _folders(data_root):
        location = os.path.join(data_root, folder)
        assert_same(job(spark, location), location, sql)


def test_monthly_bridge_in_month_order(spark, sf_small):
    rows = datasets.mrr_waterfall_monthly(spark, sf_small).collect()
    months = [r.month_date for r in rows]
    assert months == sorted(months) and len(months) == 24


def test_quality_report_counts_match_each_check(spark, data_root):
    from revbridge.plans.checks import DECLARED_CHECKS, checked_datasets, quality_report, violations
    from revbridge.plans.model import RevenueModel

    location = os.path.join(data_root, "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.001")
    model = RevenueModel.load(spark, location)
    report = quality_report(checked_datasets(model, pin=True)).collect()
    assert len(report) == 55 == len(DECLARED_CHECKS)
    plain = checked_datasets(model)
    for row, check in zip(report, DECLARED_CHECKS):
        assert row.violations == violations(check, plain).count(), check
        assert row.status == ("pass" if row.violations == 0 else check.severity)
    assert [r.severity for r in report].count("warn") == 1
