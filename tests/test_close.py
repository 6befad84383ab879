"""Month-end close: corrected copies, publishing after checks, and what happens when a close is rejected."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from revbridge.operators import corrections
from revbridge.plans import close
from revbridge.schemas import RAW_SCHEMAS
from tests import fixtures as fx

D = dt.date


def _reasons(spark, rows):
    judged = corrections.judge_copies(spark.createDataFrame(rows, RAW_SCHEMAS["subscriptions"])).cache()
    aside = Counter()
    for r in corrections.set_aside(judged).collect():
        aside[r.subscription_id, r.end_date, r.reason] += r.copies
    return {(r.subscription_id, r.end_date) for r in corrections.usable(judged).collect()}, aside


def test_one_valid_copy_of_each_subscription_stays(spark):
    sub = fx._sub
    rows = [
        sub("S1", "A1", D(2023, 1, 1), None, "10.00", False),               # an open end is the earliest copy
        sub("S1", "A1", D(2023, 1, 1), D(2023, 5, 1), "20.00", False),
        sub("S2", "A1", D(2023, 1, 1), D(2023, 5, 1), "10.00", False),
        sub("S2", "A2", D(2023, 1, 1), D(2023, 5, 1), "10.00", False),      # two latest copies, two accounts
        sub("S2", "A1", D(2023, 1, 1), D(2023, 2, 1), "10.00", False),
        sub("S3", "A1", D(2023, 1, 1), D(2023, 9, 1), "-1.00", False),      # negative rows go first
        sub("S3", "A1", D(2023, 1, 1), D(2023, 5, 1), "10.00", False),
        sub("S4", "A1", None, None, "10.00", None), sub("S4", "A1", None, None, "10.00", None),
        sub("S5", "A1", D(2023, 1, 1), None, "10.00", False),
        sub("S5", "A1", D(2023, 1, 1), None, "10.00", False, upgrade=True),  # differs in a flag only
        sub("S6", "A1", D(2023, 1, 1), None, "10.00", False), sub("S6", "A1", D(2023, 1, 1), None, "10.00", None),
        sub(None, "A1", D(2023, 1, 1), None, "10.00", False), sub(None, "A2", D(2023, 1, 1), None, "10.00", False),
    ]
    kept, aside = _reasons(spark, rows)
    assert kept == {("S1", D(2023, 5, 1)), ("S3", D(2023, 5, 1)), ("S4", None), ("S5", None), (None, None)}
    assert aside == {
        ("S1", None, "superseded"): 1, ("S2", D(2023, 2, 1), "superseded"): 1,
        ("S2", D(2023, 5, 1), "conflicting_copies"): 2, ("S3", D(2023, 9, 1), "negative_amount"): 1,
        ("S4", None, "repeated_copy"): 1, ("S5", None, "repeated_copy"): 1, ("S6", None, "conflicting_copies"): 2,
    }


def _raw(spark, subscriptions=None, accounts=None):
    accounts = accounts or [a[:4] + (D(2022, 1, 5),) + a[5:] for a in fx.ACCOUNTS] + [fx.ACCOUNTS[0]]
    return fx.raw_tables(spark, accounts=accounts, subscriptions=subscriptions)


def test_close_publishes_a_bridge_over_the_window_of_the_data(spark, tmp_path):
    extra = fx._sub("S1", "A1", D(2023, 1, 15), D(2023, 2, 15), "70.00", False)  # corrects S1
    bridge = close.close_month(_raw(spark, [*fx.SUBSCRIPTIONS, extra]), str(tmp_path), "2023-07-15").collect()
    months = {r.month_date: r for r in bridge}
    assert [r.month_date for r in bridge] == [D(2022 + i // 12, i % 12 + 1, 1) for i in range(18)]
    assert months[D(2022, 1, 1)].new_mrr == 30 and months[D(2022, 11, 1)].churned_mrr == -30
    # A4 pays 120 from June 2022, A1 now 70 until February 2023 and A2 200 in January and February.
    assert [months[D(2023, m, 1)].ending_mrr for m in (1, 2, 3)] == [390, 390, 290]
    aside = close.published_set_aside(spark, str(tmp_path)).collect()
    assert [(r.subscription_id, r.mrr_amount, r.reason, r.copies) for r in aside] == [("S1", Decimal(100), "superseded", 1)]


def test_a_rejected_close_leaves_the_published_bridge(spark, tmp_path):
    dest = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        close.published_bridge(spark, dest)
    first = close.close_month(_raw(spark), dest, "2023-07-15").collect()
    changed = _raw(spark, fx.SUBSCRIPTIONS[:4])
    always = {"made_up": lambda bridge: bridge.where("ending_mrr >= 0")}
    with pytest.raises(close.CloseRejectedError, match="made_up"):
        close.close_month(changed, dest, "2023-07-15", checks=always)
    undated = _raw(spark, accounts=[a[:4] + (None,) + a[5:] for a in fx.ACCOUNTS])
    for raw, day in ((undated, "2023-07-15"), (changed, "2022-01-15")):
        with pytest.raises(close.CloseRejectedError, match="window"):
            close.close_month(raw, dest, day)
    assert close.published_bridge(spark, dest).collect() == first
    second = close.close_month(changed, dest, "2023-07-15").collect()
    assert len(second) == len(first) and second != first
    assert close.published_bridge(spark, dest).collect() == second


def test_a_bridge_that_does_not_reconcile_is_found(spark):
    month = {"beginning_mrr": "0.00", "net_new_mrr": "5.00", "ending_mrr": "5.00"}
    rows = [{**month, "month_date": D(2023, 1, 1)}, {**month, "month_date": D(2023, 2, 1), "beginning_mrr": "5.01", "ending_mrr": "-0.01"}]
    schema = "month_date date, beginning_mrr decimal(38,2), net_new_mrr decimal(38,2), ending_mrr decimal(38,2)"
    rows = [tuple(Decimal(r[c]) if c != "month_date" else r[c] for c in ("month_date", *month)) for r in rows]
    bridge = spark.createDataFrame(rows, schema)
    found = {name for name, find in close.BRIDGE_CHECKS.items() if find(bridge).count()}
    assert found == {"ending_mrr:accepted_range", "waterfall_reconciles", "month_chain"}
