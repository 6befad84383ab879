"""Stored marts are judged as they stand: damage shows although the raw tables are sound."""

import pytest
from pyspark.sql import functions as F

from revbridge.plans import refresh
from revbridge.plans.model import RevenueModel
from revbridge.plans.stored_checks import StoredMartError, check_stored_marts, require_sound_marts
from tests import fixtures as fx


def _report(spark, destination):
    return {(r.mart_name, r.check_name): (r.violations, r.status) for r in check_stored_marts(spark, destination).collect()}


@pytest.fixture
def marts(spark, tmp_path):
    destination = str(tmp_path / "marts")
    refresh.full_refresh(RevenueModel(fx.raw_tables(spark), fx.START, fx.END), destination)
    return destination


def _damage(spark, source, target, name, change):
    """A copy of all marts in which one has been changed."""
    for mart in refresh.MART_COLUMNS:
        rows = spark.read.parquet(f"{source}/{mart}")
        (change(rows) if mart == name else rows).write.parquet(f"{target}/{mart}")


def test_sound_marts_pass(spark, marts):
    report = check_stored_marts(spark, marts)
    assert report.count() == 13 and report.where("status <> 'pass' or violations <> 0").isEmpty()
    require_sound_marts(report)


def test_damaged_rows_are_reported(spark, marts, tmp_path):
    broken, cut = str(tmp_path / "broken"), str(tmp_path / "cut")
    one = F.expr("account_id = 'A1' and month_date = date'2023-03-01'")
    _damage(spark, marts, broken, "fct_mrr_waterfall", lambda d: d.withColumn(
        "current_mrr", F.when(one, F.lit(1)).otherwise(F.col("current_mrr")).cast("decimal(38,2)")).unionByName(d.where(one)))
    report = _report(spark, broken)
    assert report["fct_mrr_waterfall", "delta_arithmetic"] == (1, "error")
    assert report["fct_mrr_waterfall", "account_id+month_date:unique_combination"] == (1, "error")
    assert sum(status == "error" for _, status in report.values()) == 2

    _damage(spark, marts, cut, "dim_accounts", lambda d: d.where("account_id <> 'A2'"))
    report = _report(spark, cut)
    assert report["fct_mrr_waterfall", "account_id:relationships"] == (6, "error")
    with pytest.raises(StoredMartError, match="relationships: 6"):
        require_sound_marts(check_stored_marts(spark, cut))


def test_missing_marts_are_errors(spark, marts, tmp_path):
    partial = str(tmp_path / "partial")
    spark.read.parquet(f"{marts}/fct_mrr_waterfall").write.parquet(f"{partial}/fct_mrr_waterfall")
    spark.read.parquet(f"{marts}/fct_mrr_waterfall_monthly").drop("ending_mrr").write.parquet(f"{partial}/fct_mrr_waterfall_monthly")
    report = _report(spark, partial)
    assert len(report) == 13
    assert {key[0] for key, (n, status) in report.items() if n is None and status == "error"} == {
        "dim_accounts", "fct_mrr_waterfall", "fct_mrr_waterfall_monthly"}
    assert report["fct_mrr_waterfall", "account_id:relationships"] == (None, "error")
    assert report["fct_mrr_waterfall", "account_id:not_null"] == (0, "pass")
    assert {status for _, status in _report(spark, str(tmp_path / "nothing")).values()} == {"error"}
