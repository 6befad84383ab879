"""Randomised checks of the waterfall against a brute-force computation in plain Python."""

import calendar
import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revbridge.plans.model import RevenueModel
from revbridge.sources import RawTables
from tests import fixtures as fx

START, END = dt.date(2023, 1, 1), dt.date(2023, 6, 1)
MONTHS = [dt.date(2023, m, 1) for m in range(1, 7)]
ACCOUNTS = ["A1", "A2", "A3", "A4"]

subscription = st.tuples(
    st.sampled_from(ACCOUNTS + [None, "A9"]),
    st.one_of(st.none(), st.dates(dt.date(2022, 10, 1), dt.date(2023, 8, 1))),
    st.one_of(st.none(), st.integers(-40, 200)),
    st.sampled_from(["0.00", "10.50", "99.99", "200.00", "-5.00"]),
    st.sampled_from([False, True, None]),
)


def _rows(draws):
    rows = []
    for i, (acct, start, length, mrr, trial) in enumerate(draws):
        end = None if start is None or length is None else start + dt.timedelta(days=length)
        rows.append(fx._sub(f"S{i}", acct, start, end, mrr, trial))
    return rows


def _brute_force(rows):
    def active(start, end, month):
        last = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        return start is not None and start <= last and (end is None or end >= month)

    out = {}
    for acct in ACCOUNTS:
        prior, had = Decimal("0"), False
        for month in MONTHS:
            cur = sum((Decimal("0") if r[8] is True else r[6]) for r in rows
                      if r[1] == acct and active(r[2], r[3], month)) or Decimal("0")
            if prior == 0 and cur == 0:
                kind = "no_activity"
            elif prior == 0 and cur > 0:
                kind = "reactivation" if had else "new"
            elif prior > 0 and cur == 0:
                kind = "churn"
            elif prior > 0 and cur > prior:
                kind = "expansion"
            elif prior > 0 and cur < prior:
                kind = "contraction"
            else:
                kind = "retained"
            out[(acct, month)] = (prior, cur, kind)
            had = had or cur > 0
            prior = cur
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(subscription, min_size=1, max_size=12))
def test_movements_and_bridge_match_brute_force(spark, draws):
    rows = _rows(draws)
    accounts = [fx._acct(int(a[1:])) for a in ACCOUNTS]
    model = RevenueModel(fx.raw_tables(spark, accounts=accounts, subscriptions=rows), START, END)
    expected = _brute_force(rows)
    got = {(r.account_id, r.month_date): (r.prior_mrr, r.current_mrr, r.movement_type)
           for r in model.account_mrr_changes.collect()}
    assert got == expected
    bridge = model.mrr_waterfall_monthly.collect()
    for r in bridge:
        month_rows = [v for (a, m), v in expected.items() if m == r.month_date]
        assert r.beginning_mrr == sum(p for p, _, _ in month_rows)
        assert r.ending_mrr == sum(c for _, c, _ in month_rows)
        assert r.new_account_count == sum(1 for *_, k in month_rows if k == "new")
    assert sum(1 for (a, m), v in expected.items() if v[2] == "new") <= len(ACCOUNTS) * len(MONTHS)
    news = {}
    for (a, m), v in expected.items():
        news[a] = news.get(a, 0) + (v[2] == "new")
    assert all(n <= 1 for n in news.values())
    raw = fx.raw_tables(spark, accounts=accounts[::-1], subscriptions=rows[::-1])
    reordered = RawTables(
        accounts=raw.accounts.repartition(2), subscriptions=raw.subscriptions.repartition(3),
        feature_usage=raw.feature_usage, support_tickets=raw.support_tickets, churn_events=raw.churn_events,
    )
    other = RevenueModel(reordered, START, END)
    assert [tuple(r) for r in other.mrr_waterfall_monthly.collect()] == [tuple(r) for r in bridge]
