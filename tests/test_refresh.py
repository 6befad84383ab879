"""Full refresh, stored marts, views, quarantine and exact-copy removal."""

import datetime as dt
from decimal import Decimal

from revbridge.plans import refresh
from revbridge.plans.model import RevenueModel
from revbridge.settings import MART_NAMES
from revbridge.sources.marts import read_mart
from tests import fixtures as fx
from tests.compare import normalise


def test_full_refresh_stores_marts_and_rerun_replaces(spark, tmp_path):
    model = RevenueModel(fx.raw_tables(spark), fx.START, fx.END)
    dest = str(tmp_path / "marts")
    counts, report = refresh.full_refresh(model, dest)
    first = report.collect()
    counts2, _ = refresh.full_refresh(model, dest)
    assert {r.mart_name: r.row_count for r in counts.collect()} == {r.mart_name: r.row_count for r in counts2.collect()}
    built = refresh.build_marts(model)
    for name in MART_NAMES:
        stored = read_mart(spark, dest, name, refresh.MART_COLUMNS[name])
        assert normalise(stored.collect()) == normalise(built[name].collect()), name
    months = [r.month_date for r in read_mart(spark, dest, "fct_mrr_waterfall_monthly").collect()]
    assert months == sorted(months) and len(months) == 6
    statuses = {r.status for r in first}
    assert statuses <= {"pass", "warn", "error"} and len(first) == 55


def test_views_are_registered(spark, tmp_path):
    model = RevenueModel(fx.raw_tables(spark), fx.START, fx.END)
    refresh.full_refresh(model, str(tmp_path / "marts"))
    churned = spark.sql("SELECT account_id FROM int_account_mrr_changes WHERE movement_type = 'churn'").collect()
    assert [r.account_id for r in churned] == ["A2"]


def test_quarantine_splits_every_row(spark, tmp_path):
    # Made-up faulty rows: an unknown account, a negative amount and an odd billing frequency.
    subs = fx.SUBSCRIPTIONS + [
        ("S20", "A99", dt.date(2023, 1, 1), None, "Pro", 1, Decimal("-5.00"), Decimal("0.00"), False,
         False, False, False, "quarterly", True),
        ("S21", None, dt.date(2023, 1, 1), None, "Pro", 1, Decimal("5.00"), Decimal("60.00"), False,
         False, False, False, "monthly", True),
    ]
    raw = fx.raw_tables(spark, subscriptions=subs).as_dict()
    dest = str(tmp_path / "q")
    listed = {(r.table_name, r.row_key, r.reason) for r in refresh.quarantine(raw, dest).collect()}
    assert listed == {
        ("subscriptions", "S20", "account_id:relationship"),
        ("subscriptions", "S20", "mrr_amount:range"),
        ("subscriptions", "S20", "billing_frequency:accepted_values"),
        ("subscriptions", "S21", "account_id:not_null"),
    }
    clean = refresh.clean_rows(spark, dest, "subscriptions")
    assert clean.count() == len(fx.SUBSCRIPTIONS)
    assert refresh.quarantined_rows(spark, dest, "subscriptions").count() == 4


def test_exact_copies_are_set_aside(spark, tmp_path):
    from revbridge.operators.usage_reports import exact_copies
    usage = fx.raw_tables(spark, usage=fx.USAGE + [fx.USAGE[0], fx.USAGE[0]]).feature_usage
    unique_rows, surplus = exact_copies(usage)
    assert unique_rows.count() == len(fx.USAGE)
    assert [(r.usage_id, r.extra_copies) for r in surplus.collect()] == [("U1", 2)]
