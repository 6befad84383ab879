"""Board reports and plan history: figures worked out by hand, and a day-by-day check."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revbridge.operators import board_reports as board
from revbridge.operators import revenue_reports as rr
from revbridge.operators.plan_history import account_plan_history
from revbridge.plans.model import RevenueModel
from revbridge.schemas import RAW_SCHEMAS
from tests import fixtures as fx

D = dt.date
M = [D(2023, m, 1) for m in range(1, 7)]


@pytest.fixture(scope="module")
def model(spark):
    return RevenueModel(fx.raw_tables(spark, accounts=fx.ACCOUNTS + [fx._acct(2)]), fx.START, fx.END)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cohort_retention_is_null_only_after_the_window(model):
    rows = _rows(board.net_revenue_retention_by_cohort(rr.first_revenue_cohorts(model.account_months)))
    assert rows == [(M[0], 3, Decimal(420), pytest.approx(270 / 420), None, None),
                    (M[3], 1, Decimal(60), None, None, None), (M[5], 1, Decimal("40.50"), None, None, None)]


def test_cohort_that_left_keeps_nothing(spark):
    subs = [fx._sub("S1", "A1", D(2023, 1, 1), D(2023, 2, 1), "10.00", False)]
    model = RevenueModel(fx.raw_tables(spark, subscriptions=subs), fx.START, fx.END)
    ((*_, after_three, after_six, _),) = _rows(board.net_revenue_retention_by_cohort(rr.first_revenue_cohorts(model.account_months)))
    assert after_three == 0 and after_six is None


def test_annual_bridge_takes_stated_amounts_of_annual_contracts(spark):
    def sub(sid, account, start, end, mrr, arr, billing, trial=False):
        row = list(fx._sub(sid, account, start, end, mrr, trial))
        row[7], row[12] = None if arr is None else Decimal(arr), billing
        return tuple(row)

    subs = [sub("S1", "A1", D(2022, 1, 1), D(2022, 12, 31), "10.00", "100.00", "annual"),
            sub("S2", "A1", D(2023, 1, 1), None, "10.00", "999.00", "monthly"),
            sub("S3", "A2", D(2022, 5, 1), D(2023, 3, 1), "5.00", None, "annual"),
            sub("S4", "A3", D(2022, 5, 1), None, "5.00", "70.00", "annual", trial=True)]
    model = RevenueModel(fx.raw_tables(spark, subscriptions=subs, accounts=fx.ACCOUNTS + [fx._acct(1)]), D(2022, 1, 1), D(2023, 6, 1))
    rows = [tuple(r) for r in board.arr_bridge_annual(model.stg_subscriptions, model.account_ids, model.start_month, model.end_month).collect()]
    money = lambda *values: tuple(map(Decimal, values))
    assert rows == [(2022, *money(0, 160, 0, 0, 0, 0, 160, 160), 2), (2023, *money(160, 0, 20, 0, -60, 0, -40, 120), 1)]


def test_drivers_of_every_movement(model):
    """A4 renews in March: the old contract overlaps the new one and goes a month later."""
    rows = _rows(board.mrr_change_drivers(model.stg_subscriptions, model.account_months, fx.START, fx.END))
    expected = [(M[2], "churn", "lost", 1, -200), (M[2], "expansion", "added", 1, 50), (M[2], "expansion", "renewal", 1, 120),
                (M[3], "contraction", "replaced", 1, -120), (M[3], "new", "added", 1, 60), (M[4], "contraction", "lost", 1, -50),
                (M[4], "reactivation", "added", 1, 80), (M[5], "new", "added", 1, "40.50")]
    assert rows == _sorted(expected)


def _sorted(rows):
    return sorted(((*r[:-1], Decimal(r[-1]).quantize(Decimal("0.01"))) for r in rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drivers_add_up_to_the_movements(spark, data_root, folder):
    model = RevenueModel.load(spark, f"{data_root}/{folder}")
    drivers = board.mrr_change_drivers(model.stg_subscriptions, model.account_months, model.start_month, model.end_month)
    total = lambda df, amount: {(r[0], r[1]): r[2] for r in df.groupBy("month_date", "movement_type").agg(F.sum(amount)).collect() if r[2]}
    moved = model.account_months.where(F.col("month_date") > F.lit(model.start_month))
    assert total(drivers, "mrr_change") == total(moved, "mrr_delta")


def test_corrected_end_restates_later_months(spark):
    """S1 was first reported as ending in February, then in April; S2 is merely repeated."""
    subs = [fx._sub("S1", "A1", D(2023, 1, 1), D(2023, 2, 1), "10.00", False), fx._sub("S1", "A1", D(2023, 1, 1), D(2023, 4, 1), "10.00", False),
            *[fx._sub("S2", "A2", D(2023, 1, 1), None, "30.00", False)] * 2, fx._sub(None, "A3", D(2023, 1, 1), None, "5.00", False),
            fx._sub(None, "A3", D(2023, 1, 1), D(2023, 3, 1), "5.00", False)]
    model = RevenueModel(fx.raw_tables(spark, subscriptions=subs, accounts=fx.ACCOUNTS + [fx._acct(1)]), fx.START, fx.END)
    rows = _rows(board.mrr_restatement(model.stg_subscriptions, model.account_ids, fx.START, fx.END))
    ten, none = Decimal("10.00"), Decimal("0.00")
    assert rows == [("A1", M[2], none, ten, ten, "churn", "retained"), ("A1", M[3], none, ten, ten, "no_activity", "retained"),
                    ("A1", M[4], none, none, none, "no_activity", "churn")]


def test_early_use_and_retention(spark):
    def paying(account, start, end):
        return fx._sub(f"S{account}", account, start, end, "10.00", False)

    subs = [paying("A1", D(2023, 2, 1), None), paying("A2", D(2023, 3, 1), D(2023, 9, 1)), paying("A3", D(2023, 12, 1), None),
            paying("A4", D(2023, 1, 1), None), paying("A5", D(2023, 2, 1), D(2023, 3, 1))]
    use = lambda account, day, feature: ("U", f"S{account}", day, feature, 0, 1, 0, False, dt.datetime(2024, 1, 1))
    usage = [use("A1", D(2023, 4, 30), "search"), use("A1", D(2023, 4, 30), "search"), use("A2", D(2023, 3, 1), "search"),
             use("A3", D(2024, 3, 1), "search"), use("A2", D(2023, 5, 1), "Export"), use("A4", D(2023, 1, 1), "import"), use("A1", None, "import")]
    model = RevenueModel(fx.raw_tables(spark, subscriptions=subs, usage=usage), D(2023, 1, 1), D(2024, 12, 1))
    rows = _rows(board.early_feature_retention(model.account_months, model.raw.feature_usage, model.raw.subscriptions, model.start_month, model.end_month))
    assert rows == [("Export", 1, 2, 0.0, 1.0), ("search", 2, 1, 0.5, 1.0)]


def test_plan_history_equals_the_plan_of_every_day(spark, data_root):
    """Every account's plan on each day of three years, looked up contract by contract."""
    made = [("S1", "A1", D(2023, 1, 1), None, "Pro", 1), ("S2", "A1", D(2023, 2, 1), D(2023, 2, 10), "Basic", 1),
            ("S3", "A1", D(2023, 2, 11), D(2023, 3, 1), "Pro", 1), ("S4", "A2", D(2023, 1, 1), D(2023, 1, 5), None, None),
            ("S5", "A2", D(2023, 1, 6), D(2023, 1, 9), None, None), ("S6", "A2", D(2023, 1, 6), D(2023, 1, 7), "Pro", 2),
            ("S7", "A2", D(2023, 2, 2), D(2023, 2, 1), "Pro", 2), ("S8", None, D(2023, 2, 2), None, "Pro", 2), ("S9", "A2", None, None, "Pro", 2)]
    made = spark.createDataFrame([(s, a, b, e, p, n, None, None, False, False, False, False, "monthly", True) for s, a, b, e, p, n in made], RAW_SCHEMAS["subscriptions"])
    history = _rows(account_plan_history(made))
    pro, basic = ("Pro", 1, "monthly"), ("Basic", 1, "monthly")
    assert history == [("A1", D(2023, 1, 1), D(2023, 1, 31), *pro), ("A1", D(2023, 2, 1), D(2023, 2, 10), *basic), ("A1", D(2023, 2, 11), None, *pro),
                       ("A2", D(2023, 1, 1), D(2023, 1, 5), None, None, "monthly"), ("A2", D(2023, 1, 6), D(2023, 1, 7), "Pro", 2, "monthly"),
                       ("A2", D(2023, 1, 8), D(2023, 1, 9), None, None, "monthly")]
    subs = RevenueModel.load(spark, f"{data_root}/odd").raw.subscriptions
    contracts = [r for r in subs.collect() if r.account_id is not None and r.start_date]
    low = lambda *values: tuple((v is not None, v) for v in values)
    by_day = {}
    for r in contracts:
        last = min(r.end_date or D(2025, 12, 31), D(2025, 12, 31))
        for n in range((last - r.start_date).days + 1):
            best = (r.start_date, low(r.subscription_id, r.plan_tier, r.seats, r.billing_frequency))
            key = (r.account_id, r.start_date + dt.timedelta(n))
            by_day[key] = max(by_day.get(key, best), best)
    found = {}
    for r in account_plan_history(subs).collect():
        for n in range((min(r.valid_to or D(2025, 12, 31), D(2025, 12, 31)) - r.valid_from).days + 1):
            key = (r.account_id, r.valid_from + dt.timedelta(n))
            assert key not in found
            found[key] = low(r.plan_tier, r.seats, r.billing_frequency)
    assert found == {key: best[1][1:] for key, best in by_day.items()}
