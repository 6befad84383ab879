"""Reports on small hand-built rows, including odd ones (boundaries, NULLs, repeats)."""

import datetime as dt
from decimal import Decimal

from revbridge.operators import subscription_reports as sr
from revbridge.operators import support_reports as tr
from revbridge.operators import usage_reports as ur
from revbridge.operators.staging import stage_subscriptions, stage_support_tickets
from revbridge.plans import reports
from revbridge.schemas import RAW_SCHEMAS
from tests import fixtures as fx

D, TS = dt.date, dt.datetime


def _sub(sid, acct, start, end, mrr="10.00", trial=False, arr=None):
    amount = None if mrr is None else Decimal(mrr)
    annual = Decimal(arr) if arr is not None else (None if amount is None else amount * 12)
    return (sid, acct, start, end, "Pro", 1, amount, annual, trial, False, False, False, "monthly", True)


def _subs(spark, rows):
    return stage_subscriptions(spark.createDataFrame(rows, RAW_SCHEMAS["subscriptions"]))


def test_renewal_chains_link_adjacent_and_overlapping(spark):
    subs = _subs(spark, [
        _sub("S1", "A", D(2023, 1, 1), D(2023, 1, 31)),
        _sub("S2", "A", D(2023, 2, 1), D(2023, 3, 1)),     # starts the day after S1 ends: linked
        _sub("S3", "A", D(2023, 3, 3), D(2023, 3, 2)),     # reversed: covers its start only; gap of 2 days
        _sub("S4", "A", D(2023, 3, 3), None),              # same start as S3, open
        _sub("S0", "B", D(2023, 1, 1), D(2023, 1, 10)),
        _sub("S0", "B", D(2023, 1, 1), D(2023, 1, 10)),    # repeated row
        _sub("S9", None, D(2023, 1, 1), None),             # no account: left out
        _sub("S8", "B", None, None),                       # no start: left out
    ])
    rows = sorted(tuple(r) for r in sr.renewal_chains(subs).collect())
    assert rows == [
        ("S0", "B", "S0", D(2023, 1, 1), D(2023, 1, 10), 2),
        ("S0", "B", "S0", D(2023, 1, 1), D(2023, 1, 10), 2),
        ("S1", "A", "S1", D(2023, 1, 1), D(2023, 3, 1), 2),
        ("S2", "A", "S1", D(2023, 1, 1), D(2023, 3, 1), 2),
        ("S3", "A", "S3", D(2023, 3, 3), None, 2),
        ("S4", "A", "S3", D(2023, 3, 3), None, 2),
    ]


def test_trial_conversion_same_day_and_later(spark):
    subs = _subs(spark, [
        _sub("T1", "A", D(2023, 1, 5), None, "0.00", trial=True),
        _sub("P1", "A", D(2023, 1, 5), None, "20.00"),             # same day counts
        _sub("T2", "A", D(2023, 2, 1), None, "0.00", trial=True),
        _sub("P2", "A", D(2023, 3, 1), None, "20.00", trial=None),  # NULL trial flag pays
        _sub("T3", "B", D(2023, 1, 1), None, "0.00", trial=True),
        _sub("P3", "B", D(2022, 12, 1), None, "20.00"),            # before the trial: not a conversion
        _sub("P4", "B", D(2023, 2, 1), None, "0.00"),              # no money: not a conversion
    ])
    got = {r.subscription_id: (r.converted, r.first_paid_start, r.days_to_convert)
           for r in sr.trial_conversion(subs).collect()}
    assert got == {"T1": (True, D(2023, 1, 5), 0), "T2": (True, D(2023, 3, 1), 28), "T3": (False, None, None)}


def test_interval_anomalies_list_each_problem(spark):
    subs = _subs(spark, [
        _sub("S1", "A1", None, None, None),
        _sub("S2", "A9", D(2023, 2, 1), D(2023, 1, 1), "-1.00"),
        _sub("S3", "A1", D(2023, 1, 1), None, "5.00", trial=True),
    ])
    accounts = fx.raw_tables(spark).accounts
    got = sorted(tuple(r) for r in sr.subscription_interval_anomalies(subs, accounts).collect())
    assert got == [("S1", "A1", "null_amount"), ("S1", "A1", "null_start"),
                   ("S2", "A9", "end_before_start"), ("S2", "A9", "negative_amount"),
                   ("S2", "A9", "unknown_account"), ("S3", "A1", "paid_trial")]


def test_arr_mismatch_is_exact(spark):
    subs = _subs(spark, [_sub("S1", "A", D(2023, 1, 1), None, "10.00", arr="120.00"),
                         _sub("S2", "A", D(2023, 1, 1), None, "10.00", arr="120.01"),
                         _sub("S3", "A", D(2023, 1, 1), None, "10.00", arr=None)])
    got = [(r.subscription_id, r.difference) for r in sr.arr_mrr_mismatch(subs).collect()]
    assert got == [("S2", Decimal("0.01"))]


def test_ticket_mismatch_issue_order(spark):
    tickets = stage_support_tickets(spark.createDataFrame([
        ("T1", "A", TS(2023, 1, 2), TS(2023, 1, 1), None, "low", 1, None, False),        # closed first
        ("T2", "A", TS(2023, 1, 1), TS(2023, 1, 1, 2), None, "low", 1, None, False),     # hours missing
        ("T3", "A", TS(2023, 1, 1), TS(2023, 1, 1, 2), 2.05, "low", 1, None, False),     # within 0.1
        ("T4", "A", TS(2023, 1, 1), TS(2023, 1, 1, 2), 2.2, "low", 1, None, False),      # off by 0.2
        ("T5", "A", TS(2023, 1, 1), None, None, "low", 1, None, False),                  # open
    ], RAW_SCHEMAS["support_tickets"]))
    got = {r.ticket_id: (r.issue, round(r.computed_hours, 6)) for r in tr.ticket_resolution_mismatch(tickets).collect()}
    assert got == {"T1": ("closed_before_submitted", -24.0), "T2": ("missing_hours", 2.0),
                   "T4": ("hours_differ", 2.0)}


def test_late_arrival_boundary(spark):
    usage = spark.createDataFrame([
        ("U1", "S1", D(2023, 1, 1), "f", 5, 1, 0, False, TS(2023, 1, 3)),          # exactly 48 h: on time
        ("U2", "S1", D(2023, 1, 1), "f", 7, 1, 0, False, TS(2023, 1, 3, 0, 0, 1)),  # one second more: late
        ("U3", "S1", None, "f", 9, 1, 0, False, TS(2023, 1, 9)),                   # no date: left out
    ], RAW_SCHEMAS["feature_usage"])
    (row,) = ur.late_usage_arrivals(usage).collect()
    assert (row.month_date, row.total_rows, row.late_rows, row.late_usage_events) == (D(2023, 1, 1), 2, 1, 7)
    assert abs(row.max_delay_days - (2 + 1 / 86400)) < 1e-9


def test_usage_outside_with_repeated_subscription_ids(spark):
    subs = spark.createDataFrame([_sub("S1", "A", D(2023, 1, 1), D(2023, 1, 31)),
                                  _sub("S1", "A", D(2023, 3, 1), None)], RAW_SCHEMAS["subscriptions"])
    usage = spark.createDataFrame([
        ("U1", "S1", D(2023, 1, 15), "f", 1, 1, 0, False, TS(2023, 2, 1)),
        ("U2", "S1", D(2023, 2, 15), "f", 2, 1, 0, False, TS(2023, 2, 16)),
        ("U2", "S1", D(2023, 2, 15), "f", 2, 1, 0, False, TS(2023, 2, 16)),
        ("U3", "S7", D(2023, 2, 15), "f", 3, 1, 0, False, TS(2023, 2, 16)),
    ], RAW_SCHEMAS["feature_usage"])
    got = sorted((r.usage_id, r.issue) for r in ur.usage_outside_subscription(usage, subs).collect())
    assert got == [("U2", "outside_period"), ("U2", "outside_period"), ("U3", "unknown_subscription")]


def test_window_bounds_and_freshness_with_nulls(spark):
    accounts = spark.createDataFrame([fx._acct(1)[:4] + (None,) + fx._acct(1)[5:]], RAW_SCHEMAS["accounts"])
    (row,) = reports.window_bounds(accounts, "2024-03-15").collect()
    assert row.start_month is None and row.end_month == D(2024, 2, 1)
    tables = fx.raw_tables(spark, accounts=[fx._acct(1)[:4] + (None,) + fx._acct(1)[5:]]).as_dict()
    fresh = {r.table_name: r for r in reports.freshness(tables, dt.datetime(2023, 3, 1)).collect()}
    assert fresh["accounts"].latest_loaded is None and fresh["accounts"].age_hours is None
    assert fresh["support_tickets"].latest_loaded == dt.datetime(2023, 2, 11, 9)
    assert fresh["support_tickets"].age_hours == 18 * 24 - 9
    assert fresh["feature_usage"].age_hours < 0
