"""CSV extracts: exact round trip of awkward text, header checks and type inference."""

import datetime as dt
from decimal import Decimal

import pytest

from revbridge.schemas import RAW_SCHEMAS
from revbridge.sources import extracts, read_raw
from revbridge.sources.extracts import export_extracts, extract_path, inferred_types, land_raw, read_extract
from tests import fixtures as fx
from tests.compare import normalise

# Made-up churn feedback exercising quoting, separators, line breaks and edge spaces.
ODD_TEXT = ['  too expensive ', 'missing "export", slow', "line one\nline two", " tab\tin", "", None,
            "ünïcödé ✓", "\ue000", '""']


def _odd_churn():
    return [(f"C{i}", "A1", dt.date(2023, 1, 1), "pricing", Decimal("1.25"), True, None, False, text)
            for i, text in enumerate(ODD_TEXT)]


def test_round_trip_keeps_every_value(spark, tmp_path):
    raw = fx.raw_tables(spark, churn=_odd_churn())
    src, dest = str(tmp_path / "csv"), str(tmp_path / "raw")
    export_extracts(raw.as_dict(), src)
    counts = {r.table_name: r.row_count for r in land_raw(spark, src, dest).collect()}
    landed = read_raw(spark, dest)
    for name, df in raw.as_dict().items():
        assert counts[name] == df.count()
        assert landed.as_dict()[name].schema == df.schema
        assert normalise(landed.as_dict()[name].collect()) == normalise(df.collect())
    texts = sorted((r.feedback_text is None, r.feedback_text or "") for r in landed.churn_events.collect())
    assert texts == sorted((t is None, t or "") for t in ODD_TEXT)


def test_exported_files_have_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extracts, "ROWS_PER_FILE", 10)
    path = str(tmp_path / "numbers.csv")
    extracts.write_extract(spark.range(35).coalesce(1), path)
    assert len(list((tmp_path / "numbers.csv").glob("part-*"))) == 4
    assert sorted(r.id for r in read_extract(spark, path).collect()) == list(range(35))


def test_rerun_replaces_landed_tables(spark, tmp_path):
    raw = fx.raw_tables(spark)
    src, dest = str(tmp_path / "csv"), str(tmp_path / "raw")
    export_extracts(raw.as_dict(), src)
    land_raw(spark, src, dest)
    land_raw(spark, src, dest)
    assert read_raw(spark, dest).accounts.count() == len(fx.ACCOUNTS)


def test_mismatched_header_is_rejected(spark, tmp_path):
    raw = fx.raw_tables(spark)
    path = extract_path(str(tmp_path), "accounts")
    cols = raw.accounts.columns
    swapped = raw.accounts.select(cols[1], cols[0], *cols[2:])
    swapped.write.option("header", "true").csv(path)
    with pytest.raises(Exception):
        read_extract(spark, path, RAW_SCHEMAS["accounts"]).collect()


def test_inference_reads_all_values(spark, tmp_path):
    raw = fx.raw_tables(spark)
    export_extracts(raw.as_dict(), str(tmp_path))
    types = {(r.table_name, r.column_name): r.inferred_type for r in inferred_types(spark, str(tmp_path)).collect()}
    assert types[("subscriptions", "start_date")] == "date"
    assert types[("subscriptions", "is_trial")] == "boolean"
    assert types[("accounts", "account_id")] == "string"


def test_bad_extract_leaves_all_raw_tables(spark, sf_small, tmp_path):

    raw, good, bad, landed = read_raw(spark, sf_small), str(tmp_path / "good"), str(tmp_path / "bad"), str(tmp_path / "raw")
    tables = {name: getattr(raw, name) for name in ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events")}
    export_extracts(tables, good)
    before = land_raw(spark, good, landed).collect()
    export_extracts({**tables, "support_tickets": tables["support_tickets"].withColumnRenamed("priority", "urgency")}, bad)
    with pytest.raises(Exception):
        land_raw(spark, bad, landed)
    counts = {name: spark.read.parquet(f"{landed}/{name}.parquet").count() for name in tables}
    assert counts == {r.table_name: r.row_count for r in before}
