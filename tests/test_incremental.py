"""Incremental refresh and dimension upsert equal a full rebuild on the current tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revbridge.operators.revenue import DETAIL_COLUMNS
from revbridge.plans import incremental as inc
from revbridge.plans.model import RevenueModel
from revbridge.sources.marts import write_mart
from tests import fixtures as fx
from tests.compare import normalise


def _rows(df):
    return normalise(df.collect())


def test_month_refresh_equals_rebuild(spark, tmp_path):
    # The older copy lacks account A6 (new since) and S4, which starts in May.
    old = fx.raw_tables(spark, accounts=fx.ACCOUNTS[:5],
                        subscriptions=[s for s in fx.SUBSCRIPTIONS if s[0] != "S4"])
    current = fx.raw_tables(spark)
    dest = str(tmp_path / "marts")
    inc.build_detail(RevenueModel(old, fx.START, fx.END), dest)
    before = {(r.account_id, r.month_date): r for r in spark.read.parquet(f"{dest}/fct_mrr_waterfall").collect()}
    got = inc.incremental_month_refresh(RevenueModel(current, fx.START, fx.END), dest, dt.date(2023, 5, 1))
    expected = RevenueModel(current, fx.START, fx.END).mrr_waterfall_detail
    assert got.columns == list(DETAIL_COLUMNS)
    assert _rows(got) == _rows(expected)
    assert ("A6", dt.date(2023, 1, 1)) not in before
    assert {r.movement_type for r in got.collect() if r.account_id == "A2" and r.month_date.month == 5} \
        == {"reactivation"}


def _files(folder, month):
    return {p.name: p.stat().st_mtime_ns for p in (folder / f"month_date={month}").glob("*.parquet")}


def test_month_refresh_keeps_earlier_stored_months(spark, tmp_path):
    # One stored row of April is deliberately changed, and A6 is new since the table was stored.
    old = RevenueModel(fx.raw_tables(spark, accounts=fx.ACCOUNTS[:5]), fx.START, fx.END)
    model = RevenueModel(fx.raw_tables(spark), fx.START, fx.END)
    april = F.expr("account_id = 'A1' and month_date = date'2023-04-01'")
    changed = old.mrr_waterfall_detail.withColumn("industry", F.when(april, "Changed").otherwise(F.col("industry")))
    dest, months = str(tmp_path), ["2023-04-01", "2023-06-01"]
    write_mart(changed, dest, "fct_mrr_waterfall")
    before = [_files(tmp_path / "fct_mrr_waterfall", m) for m in months]
    got = inc.incremental_month_refresh(model, dest, dt.date(2023, 6, 1)).cache()
    after = [_files(tmp_path / "fct_mrr_waterfall", m) for m in months]
    assert before[0].items() < after[0].items() and not before[1].items() & after[1].items()
    expected = model.mrr_waterfall_detail.withColumn("industry", F.when(april, "Changed").otherwise(F.col("industry")))
    assert _rows(got) == _rows(expected)
    assert _rows(inc.incremental_month_refresh(model, dest, dt.date(2023, 6, 1))) == _rows(expected)


def test_dimension_upsert_equals_rebuild(spark, tmp_path):
    retired = fx._acct(9)
    old = fx.raw_tables(
        spark,
        accounts=fx.ACCOUNTS + [retired],
        subscriptions=fx.SUBSCRIPTIONS[:-1],
        churn=fx.CHURN_EVENTS[:2],
        tickets=fx.TICKETS[:1],
    )
    current = fx.raw_tables(spark)
    dest = str(tmp_path / "dim")
    inc.build_dimension(RevenueModel(old, fx.START, fx.END), dest)
    changed = {r.account_id for r in inc.upsert_dimension(RevenueModel(current, fx.START, fx.END), dest).collect()}
    assert changed == {"A1", "A2", "A5", "A9"}
    got = inc.read_dimension(spark, dest)
    expected = RevenueModel(current, fx.START, fx.END).dim_accounts
    assert _rows(got) == _rows(expected)
    assert got.where("account_id = 'A2'").first().total_refunded_usd == Decimal("22.25")


def test_dimension_upsert_without_changes_is_stable(spark, tmp_path):
    current = fx.raw_tables(spark)
    dest = str(tmp_path / "dim")
    model = RevenueModel(current, fx.START, fx.END)
    inc.build_dimension(model, dest)
    assert inc.upsert_dimension(model, dest).count() == 0
    assert _rows(inc.read_dimension(spark, dest)) == _rows(model.dim_accounts)


def test_upsert_rewrites_touched_buckets_only_and_can_fail(spark, tmp_path, monkeypatch):
    dest = str(tmp_path)
    inc.build_dimension(RevenueModel(fx.raw_tables(spark), fx.START, fx.END), dest, buckets=16)
    first, folders = _rows(inc.read_dimension(spark, dest)), inc._bucket_folders(spark, dest)
    renamed = [(a[0], "New name", *a[2:]) if a[0] == "A3" else a for a in fx.ACCOUNTS]
    model = RevenueModel(fx.raw_tables(spark, accounts=renamed), fx.START, fx.END)

    def fail(*args):
        raise OSError("made up for the test: the run stops before it publishes")

    with monkeypatch.context() as stopped:
        stopped.setattr(inc, "publish", fail)
        with pytest.raises(OSError):
            inc.upsert_dimension(model, dest)
    assert _rows(inc.read_dimension(spark, dest)) == first
    assert [r.account_id for r in inc.upsert_dimension(model, dest).collect()] == ["A3"]
    assert _rows(inc.read_dimension(spark, dest)) == _rows(model.dim_accounts)
    now = inc._bucket_folders(spark, dest)
    assert len(now) == 16 and sum(now[b] != folders[b] for b in now) == 1
    assert inc.upsert_dimension(model, dest).isEmpty()
    left = RevenueModel(fx.raw_tables(spark, accounts=[a for a in fx.ACCOUNTS if a[0] != "A3"]), fx.START, fx.END)
    inc.upsert_dimension(left, dest)
    assert _rows(inc.read_dimension(spark, dest)) == _rows(left.dim_accounts)
