"""Revenue reports on the small tables of ``tests/fixtures.py``, against figures worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from revbridge.operators import revenue_reports as rr
from revbridge.operators import subscription_reports as sr
from revbridge.plans.model import RevenueModel
from tests import fixtures as fx

M = [dt.date(2023, m, 1) for m in range(1, 7)]


@pytest.fixture(scope="module")
def model(spark):
    """The account A2 is listed twice: it still counts once."""
    return RevenueModel(fx.raw_tables(spark, accounts=fx.ACCOUNTS + [fx._acct(2)]), fx.START, fx.END)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cohorts_follow_accounts_from_their_first_paying_month(model):
    rows = _rows(rr.first_revenue_cohorts(model.account_months))
    mrr = [420, 420, 390, 270, 300, 300]
    active = [3, 3, 2, 2, 3, 3]
    january = [(M[0], M[i], i, 3, active[i], Decimal(mrr[i])) for i in range(6)]
    april = [(M[3], M[i], i - 3, 1, 1, Decimal(60)) for i in range(3, 6)]
    assert rows == january + april + [(M[5], M[5], 0, 1, 1, Decimal("40.50"))]


def test_top_accounts_rank_ties_by_id(model):
    got = [r[:4] for r in _rows(rr.top_accounts_by_mrr(model.account_months, k=2))]
    best = [("A2", 200, "A4", 120), ("A2", 200, "A4", 120), ("A4", 240, "A1", 150), ("A1", 150, "A4", 120),
            ("A4", 120, "A1", 100), ("A4", 120, "A1", 100)]
    assert got == [(m, k, b[2 * k - 2], Decimal(b[2 * k - 1])) for m, b in zip(M, best) for k in (1, 2)]
    (first, *_) = _rows(rr.top_accounts_by_mrr(model.account_months, k=1))
    assert first[4] == pytest.approx(200 / 420)


def test_concurrent_subscriptions(model):
    """A1 holds two contracts in March and April, A4 two in March, when one ends and the next starts."""
    rows = _rows(rr.concurrent_subscriptions_monthly(model.account_months))
    held = [(3, 0, 0, 420), (4, 0, 0, 420), (3, 2, 390, 390), (3, 1, 150, 330), (4, 0, 0, 360), (5, 0, 0, "400.50")]
    assert rows == [(m, a, c, Decimal(x), Decimal(t)) for m, (a, c, x, t) in zip(M, held)]


def test_window_revenue_per_account(model):
    rows = {r[0]: r[1:] for r in _rows(rr.account_window_revenue(model.account_months))}
    assert rows["A1"] == (Decimal(700), 6, Decimal("116.67"), M[0], M[5])
    assert rows["A2"] == (Decimal(560), 4, Decimal(140), M[0], M[5])
    assert rows["A5"] == (Decimal("40.50"), 1, Decimal("40.50"), M[5], M[5])
    assert rows["A6"] == (Decimal(0), 0, None, None, None)
    assert len(rows) == 6


def test_plan_mix_counts_trials_apart(model):
    rows = _rows(sr.plan_tier_mix(model.subscription_months))
    mix = [(3, 3, 0, 420), (4, 3, 1, 420), (5, 4, 1, 390), (4, 4, 0, 330), (4, 4, 0, 360), (5, 5, 0, "400.50")]
    assert rows == [(m, "Pro", a, p, t, Decimal(x)) for m, (a, p, t, x) in zip(M, mix)]
