"""A small hand-built set of raw tables with known results.

Six accounts over January to June 2023.  Each subscription row exercises
one rule: open intervals, concurrent contracts, an end on the first of a
month, trials, a NULL trial flag, mid-month renewals, history before the
window and an end date before the start.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revbridge.schemas import RAW_SCHEMAS
from revbridge.sources import RawTables

D = dt.date
TS = dt.datetime
START, END = D(2023, 1, 1), D(2023, 6, 1)


def _acct(i):
    return (f"A{i}", f"Account {i}", "Software", "DE", D(2022, 1, i), "organic", "Pro", 5, False, False)


def _sub(sid, acct, start, end, mrr, trial, upgrade=False):
    return (sid, acct, start, end, "Pro", 3, Decimal(mrr), Decimal(mrr) * 12, trial, upgrade, False, False,
            "monthly", True)


ACCOUNTS = [_acct(i) for i in range(1, 7)]

SUBSCRIPTIONS = [
    _sub("S1", "A1", D(2023, 1, 15), None, "100.00", False),
    _sub("S2", "A1", D(2023, 3, 10), D(2023, 4, 20), "50.00", False, upgrade=True),
    _sub("S3", "A2", D(2023, 1, 5), D(2023, 2, 1), "200.00", False),
    _sub("S4", "A2", D(2023, 5, 31), None, "80.00", False),
    _sub("S5", "A3", D(2023, 2, 1), D(2023, 3, 31), "500.00", True),
    _sub("S6", "A3", D(2023, 4, 1), None, "60.00", None),
    _sub("S7", "A4", D(2022, 6, 1), D(2023, 3, 14), "120.00", False),
    _sub("S8", "A4", D(2023, 3, 15), None, "120.00", False),
    _sub("S9", "A5", D(2022, 1, 1), D(2022, 10, 31), "30.00", False),
    _sub("S10", "A5", D(2023, 6, 20), D(2023, 6, 5), "40.50", False),
]


def _churn(cid, acct, day, reason, refund):
    return (cid, acct, day, reason, Decimal(refund), False, False, False, None)


CHURN_EVENTS = [
    _churn("C1", "A2", D(2023, 2, 1), "pricing", "10.00"),
    _churn("C2", "A2", D(2023, 3, 2), "budget", "5.00"),
    _churn("C3", "A2", D(2023, 3, 20), "support", "7.25"),
    _churn("C4", "A5", D(2022, 10, 31), "pricing", "0.00"),
]

TICKETS = [
    ("T1", "A1", TS(2023, 1, 31, 23, 59, 59), TS(2023, 2, 1, 10), 10.0, "high", 5, 4.0, True),
    ("T2", "A1", TS(2023, 2, 10, 8), None, None, "low", 30, None, False),
    ("T3", "A2", TS(2023, 2, 11, 9), TS(2023, 2, 11, 12), 3.0, "medium", 12, None, None),
]

USAGE = [
    ("U1", "S1", D(2023, 3, 2), "search", 3, 60, 0, False, TS(2023, 3, 3)),
    ("U1", "S2", D(2023, 3, 15), "export", 2, 40, 1, True, TS(2023, 3, 16)),
    ("U2", "S1", D(2023, 3, 20), "search", 5, 100, 0, None, TS(2023, 3, 21)),
    ("U3", "S3", D(2023, 9, 1), "search", 1, 10, 2, True, TS(2023, 9, 2)),
]


def raw_tables(spark, accounts=None, subscriptions=None, churn=None, tickets=None, usage=None) -> RawTables:
    def mk(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawTables(
        accounts=mk("accounts", ACCOUNTS if accounts is None else accounts),
        subscriptions=mk("subscriptions", SUBSCRIPTIONS if subscriptions is None else subscriptions),
        feature_usage=mk("feature_usage", USAGE if usage is None else usage),
        support_tickets=mk("support_tickets", TICKETS if tickets is None else tickets),
        churn_events=mk("churn_events", CHURN_EVENTS if churn is None else churn),
    )
