"""Approximate reports stay within their stated error of the exact answer."""

import math
import os

import pytest

from revbridge.plans import reports
from tests.compare import duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


def _rank_ok(values, q, got):
    """``got`` is a value whose rank lies within 0.01*n of ceil(q*n)."""
    vals = sorted(values)
    n = len(vals)
    target = max(1, math.ceil(q * n))
    lo, hi = target - 0.01 * n, target + 0.01 * n
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(lo <= r <= hi for r in ranks) or any(
        lo <= r <= hi for r in range(1, n + 1) if vals[r - 1] == got)


def test_feature_reach_within_five_percent(spark, location):
    approx = {(r.month_date, r.feature_name): r for r in reports.approx_feature_reach(spark, location).collect()}
    exact = {(r.month_date, r.feature_name): r for r in reports.feature_adoption_monthly(spark, location).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert abs(a.approx_accounts - e.adopting_accounts) <= math.ceil(0.05 * e.adopting_accounts)
        assert a.usage_events == e.usage_events


def test_resolution_quantiles_rank_error(spark, location):
    _, rows = duck_rows(location, """
        SELECT CAST(date_trunc('month', submitted_at) AS DATE), priority, resolution_time_hours
        FROM support_tickets WHERE resolution_time_hours IS NOT NULL""")
    groups = {}
    for month, priority, hours in rows:
        groups.setdefault((month, priority), []).append(hours)
    got = reports.ticket_resolution_quantiles(spark, location).collect()
    assert {(r.submitted_month, r.priority) for r in got} == groups.keys()
    for r in got:
        values = groups[(r.submitted_month, r.priority)]
        assert r.resolved_with_hours == len(values)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert _rank_ok(values, q, v), (r, q)


def test_mrr_percentiles_rank_error(spark, location):
    from revbridge.plans.model import RevenueModel
    months = RevenueModel.load(spark, location).account_monthly_mrr.select(
        "account_id", "month_date", "mrr").distinct().where("mrr > 0").collect()
    groups = {}
    for r in months:
        groups.setdefault(r.month_date, []).append(r.mrr)
    got = reports.mrr_distribution_percentiles(spark, location).collect()
    assert {r.month_date for r in got} == groups.keys()
    for r in got:
        values = groups[r.month_date]
        assert r.paying_accounts == len(values)
        for q, v in ((0.25, r.p25_mrr), (0.5, r.p50_mrr), (0.75, r.p75_mrr), (0.9, r.p90_mrr), (0.99, r.p99_mrr)):
            assert _rank_ok(values, q, v), (r.month_date, q)
