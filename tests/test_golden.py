"""Hand-worked expectations on the small fixture in ``tests/fixtures.py``."""

import datetime as dt
from decimal import Decimal

import pytest

from revbridge.operators import quality as q
from revbridge.plans.model import RevenueModel
from tests import fixtures as fx

M = [dt.date(2023, m, 1) for m in range(1, 7)]

EXPECTED_MOVEMENTS = {
    "A1": [("100", "new"), ("100", "retained"), ("150", "expansion"), ("150", "retained"),
           ("100", "contraction"), ("100", "retained")],
    "A2": [("200", "new"), ("200", "retained"), ("0", "churn"), ("0", "no_activity"),
           ("80", "reactivation"), ("80", "retained")],
    "A3": [("0", "no_activity"), ("0", "no_activity"), ("0", "no_activity"), ("60", "new"),
           ("60", "retained"), ("60", "retained")],
    "A4": [("120", "new"), ("120", "retained"), ("240", "expansion"), ("120", "contraction"),
           ("120", "retained"), ("120", "retained")],
    "A5": [("0", "no_activity")] * 5 + [("40.50", "new")],
    "A6": [("0", "no_activity")] * 6,
}

# month: beginning, new, expansion, contraction, churned, reactivation, net new, ending, counts
EXPECTED_BRIDGE = [
    ("0", "420", "0", "0", "0", "0", "420", "420", (3, 0, 0, 0, 0, 3)),
    ("420", "0", "0", "0", "0", "0", "0", "420", (0, 0, 0, 0, 0, 3)),
    ("420", "0", "170", "0", "-200", "0", "-30", "390", (0, 2, 0, 1, 0, 2)),
    ("390", "60", "0", "-120", "0", "0", "-60", "330", (1, 0, 1, 0, 0, 3)),
    ("330", "0", "0", "-50", "0", "80", "30", "360", (0, 0, 1, 0, 1, 4)),
    ("360", "40.50", "0", "0", "0", "0", "40.50", "400.50", (1, 0, 0, 0, 0, 5)),
]


@pytest.fixture(scope="module")
def model(spark):
    return RevenueModel(fx.raw_tables(spark), fx.START, fx.END)


def test_subscription_month_counts(model):
    assert model.subscription_months.count() == 25
    assert model.account_monthly_mrr.count() == 36


def test_account_months(model):
    rows = {(r.account_id, r.month_date): r for r in model.account_monthly_mrr.collect()}
    assert rows[("A3", M[1])].active_subscription_count == 1 and rows[("A3", M[1])].mrr == 0
    assert rows[("A1", M[2])].upgrade_event_count == 1 and rows[("A1", M[3])].upgrade_event_count == 1


def test_movements(model):
    got = {(r.account_id, r.month_date): (r.current_mrr, r.movement_type)
           for r in model.account_mrr_changes.collect()}
    for account, months in EXPECTED_MOVEMENTS.items():
        for month, (mrr, kind) in zip(M, months):
            assert got[(account, month)] == (Decimal(mrr), kind), (account, month)


def test_bridge(model):
    rows = model.mrr_waterfall_monthly.collect()
    assert [r.month_date for r in rows] == M
    for r, exp in zip(rows, EXPECTED_BRIDGE):
        beginning, new, exp_, con, churn, react, net, ending, counts = exp
        assert (r.beginning_mrr, r.new_mrr, r.expansion_mrr, r.contraction_mrr, r.churned_mrr,
                r.reactivation_mrr, r.net_new_mrr, r.ending_mrr) == tuple(
            Decimal(x) for x in (beginning, new, exp_, con, churn, react, net, ending))
        assert (r.new_account_count, r.expansion_account_count, r.contraction_account_count,
                r.churned_account_count, r.reactivation_account_count,
                r.ending_active_account_count) == counts


def test_bridge_from_detail_equals_weighted_bridge(model):
    from revbridge.operators.revenue import mrr_waterfall_monthly
    direct = mrr_waterfall_monthly(model.mrr_waterfall_detail).collect()
    assert direct == model.mrr_waterfall_monthly.collect()


def test_churn_context(model):
    rows = {(r.account_id, r.month_date): r for r in model.mrr_waterfall_detail.collect()}
    feb, mar = rows[("A2", M[1])], rows[("A2", M[2])]
    assert feb.movement_type == "retained" and feb.churn_reason_code == "pricing"
    assert mar.movement_type == "churn" and mar.churn_reason_code == "support"
    assert mar.churn_refund_amount_usd == Decimal("7.25")
    assert all(r.churn_reason_code is None for k, r in rows.items() if k[0] == "A5")


def test_dimension(model):
    dim = {r.account_id: r for r in model.dim_accounts.collect()}
    assert dim["A2"].churn_event_count == 3 and dim["A2"].total_refunded_usd == Decimal("22.25")
    assert dim["A2"].most_recent_churn_date == dt.date(2023, 3, 20)
    assert dim["A1"].ticket_count == 2 and dim["A1"].escalated_ticket_count == 1
    assert dim["A1"].avg_satisfaction_score == 4.0 and dim["A2"].avg_satisfaction_score is None
    assert dim["A6"].current_plan_tier is None and dim["A6"].ticket_count == 0
    assert dim["A6"].total_refunded_usd == Decimal("0.00")


def test_ticket_facts(model):
    facts = {r.ticket_id: r for r in model.support_ticket_facts.collect()}
    assert facts["T1"].submitted_month == M[0] and facts["T1"].is_resolved
    assert facts["T2"].submitted_month == M[1] and not facts["T2"].is_resolved


def test_usage_monthly(model):
    rows = sorted(tuple(r) for r in model.feature_usage_monthly.collect())
    assert rows == [("A1", M[2], 2, 10, 200, 1, 2), ("A2", dt.date(2023, 9, 1), 1, 1, 10, 2, 1)]


def test_identities_hold(model):
    assert q.delta_arithmetic(model.mrr_waterfall_detail).count() == 0
    assert q.waterfall_reconciles(model.mrr_waterfall_monthly).count() == 0
    assert q.month_chain(model.mrr_waterfall_monthly).count() == 0


def test_negative_subscription_breaks_bridge(spark):
    subs = fx.SUBSCRIPTIONS + [fx._sub("S11", "A6", dt.date(2023, 2, 1), None, "-10.00", False)]
    model = RevenueModel(fx.raw_tables(spark, subscriptions=subs), fx.START, fx.END)
    broken = [r.month_date for r in q.waterfall_reconciles(model.mrr_waterfall_monthly).collect()]
    assert broken == [M[1]]
    kinds = {r.month_date: r.movement_type for r in model.account_mrr_changes.collect()
             if r.account_id == "A6"}
    assert kinds[M[1]] == "retained"


def test_repeated_account_is_reported(spark):
    model = RevenueModel(fx.raw_tables(spark, accounts=fx.ACCOUNTS + [fx._acct(1)]), fx.START, fx.END)
    occ = {r.occurrences for r in q.unique_combination(model.mrr_waterfall_detail,
                                                        ["account_id", "month_date"]).collect()}
    assert occ == {4}
    assert q.unique(model.raw.accounts, "account_id").collect()[0].occurrences == 2


def test_tie_on_latest_start_takes_greater_id(spark):
    subs = fx.SUBSCRIPTIONS + [fx._sub("S2b", "A1", dt.date(2023, 3, 10), None, "5.00", False)]
    model = RevenueModel(fx.raw_tables(spark, subscriptions=subs), fx.START, fx.END)
    from revbridge.operators.accounts import latest_subscription
    sub = spark.createDataFrame(
        [("S2", "A1", dt.date(2023, 3, 10), "Pro", 1, "monthly"),
         ("S2b", "A1", dt.date(2023, 3, 10), "Basic", 2, "annual"),
         ("S0", "A1", None, "Enterprise", 9, "monthly")],
        "subscription_id string, account_id string, start_date date, plan_tier string, seats long, "
        "billing_frequency string")
    assert latest_subscription(sub).collect()[0].current_plan_tier == "Basic"
    assert model.dim_accounts.where("account_id = 'A1'").collect()[0].current_seats == 3


def test_reversed_or_missing_start_gives_no_months(spark):
    subs = [fx._sub("S1", "A1", None, None, "10.00", False),
            fx._sub("S2", "A1", dt.date(2023, 4, 2), dt.date(2023, 3, 30), "10.00", False)]
    model = RevenueModel(fx.raw_tables(spark, subscriptions=subs), fx.START, fx.END)
    assert model.subscription_months.count() == 0
