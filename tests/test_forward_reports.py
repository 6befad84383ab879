"""Health score, activity before movements and the revenue outlook against figures worked out row by row."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from revbridge.operators import health
from revbridge.operators import subscription_reports as sr
from revbridge.operators.staging import stage_subscriptions
from revbridge.plans import reports
from revbridge.plans.model import RevenueModel
from tests import fixtures as fx

D, TS = dt.date, dt.datetime


def _half_up(value) -> Decimal:
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_health_score_equals_a_count_by_hand(spark):
    # S1 and S2 belong to A1 and share days; S7 and S8 to A4.
    days = [("S1", D(2023, 1, d)) for d in (16, 17, 18, 31)] + [("S1", D(2023, 3, d)) for d in (10, 11)] \
        + [("S2", D(2023, 3, d)) for d in (11, 12, 31)] + [("S1", D(2023, 4, 2)), ("S7", D(2023, 3, 1)), ("S9", None)]
    usage = [(f"U{i}", s, d, "search", 0, 1, 0, False, TS(2023, 9, 1)) for i, (s, d) in enumerate(days * 2)]
    tickets = [
        ("T1", "A1", TS(2023, 1, 31, 23), TS(2023, 1, 31, 23, 59, 59), 1.0, "low", 1, None, None),   # in time
        ("T2", "A1", TS(2023, 1, 5), TS(2023, 2, 1), 1.0, "low", 1, None, False),                    # a day late
        ("T3", "A1", TS(2023, 1, 5), TS(2023, 1, 6), 1.0, "low", 1, None, True),                     # escalated
        ("T4", "A4", TS(2023, 1, 5), None, None, "low", 1, None, False),                             # open
    ]
    m = RevenueModel(fx.raw_tables(spark, accounts=fx.ACCOUNTS + fx.ACCOUNTS[:1], usage=usage, tickets=tickets), fx.START, fx.END)
    bits = health.usage_day_bits(m.raw.feature_usage, m.raw.subscriptions)
    found = {(r.account_id, r.month_date.month): r for r in health.account_health_score(m.account_months, bits, m.stg_support_tickets).collect()}

    mrr = {(r.account_id, r.month_date.month): r.mrr for r in m.account_months.collect()}
    owner = {"S1": "A1", "S2": "A1", "S7": "A4", "S9": "A5"}
    used = defaultdict(set)
    for s, d in days:
        if d:
            used[owner[s], d.month].add(d)
    handled = {("A1", 1): Decimal(100) / 3, ("A4", 1): Decimal(0)}

    def relative(now, before):
        total = sum(before)
        return min(Decimal(100), Decimal(100) * now * len(before) / total) if total > 0 else Decimal(100)

    assert set(found) == {key for key, amount in mrr.items() if amount > 0}
    for (account, month), row in found.items():
        earlier = [(account, m) for m in range(max(1, month - 3), month)]
        revenue = _half_up(relative(mrr[account, month], [mrr[k] for k in earlier]))
        now = len(used[account, month])
        usage_score = _half_up(relative(now, [len(used[k]) for k in earlier])) if now else Decimal(0)
        support = _half_up(handled.get((account, month), 100))
        assert (row.revenue_score, row.usage_score, row.support_score) == (revenue, usage_score, support), row
        assert row.health_score == _half_up((revenue + usage_score + support) / 3)
        scores = {"revenue": revenue, "usage": usage_score, "support": support}
        assert row.weakest_signal == (None if min(scores.values()) == 100 else min(scores, key=scores.get))
    assert found["A1", 3].usage_score == 100 and found["A1", 4].usage_score < 50


def test_activity_before_movements_equals_six_look_ups(spark):
    def month(i):
        return D(2023 + i // 12, i % 12 + 1, 1)

    figures = {("A", i): (Decimal(10 + i % 3), i, i + 1, i % 2, 2 * i, 1) for i in range(12)} \
        | {("B", i): (Decimal(5 if i != 3 else 0), 7 * i, 1, 0, 0, 0) for i in range(12)}
    kinds = {("A", 7): "churn", ("A", 11): "churn", ("B", 10): "expansion", ("B", 8): "contraction", ("A", 9): "no_activity", ("A", 3): "churn"}
    rows = [(a, month(i), f[0], kinds.get((a, i), "new"), *f[1:], 0) for (a, i), f in figures.items()]
    table = spark.createDataFrame(rows, "account_id string, month_date date, current_mrr decimal(38,2), movement_type string, usage_events long, "
                                        "distinct_features long, usage_errors long, tickets_opened long, escalated_tickets long, unresolved_tickets long")
    found = {(r.movement_type, r.months_before): tuple(r)[2:] for r in health.activity_before_movements(table).collect()}
    counted = {"churn": [("A", 7), ("A", 11)], "expansion": [("B", 10)]}  # B has a month without revenue before month 8, and A too few before month 3
    assert set(found) == {(kind, n) for kind in counted for n in range(1, 7)}
    for (kind, n), values in found.items():
        earlier = [figures[a, i - n] for a, i in counted[kind]]
        assert values[0] == len(earlier)
        assert values[1:] == tuple(float(sum(column)) / len(earlier) for column in zip(*earlier))


def test_outlook_is_a_running_balance(spark):
    sub = fx._sub
    quiet = lambda row: (*row[:-1], False)  # doesn't renew by itself
    rows = [
        sub("S1", "A1", D(2023, 1, 1), None, "100.00", False), sub("S1", "A1", D(2023, 1, 1), None, "100.00", False),
        sub("S2", "A1", D(2024, 12, 31), D(2025, 1, 1), "10.00", False), quiet(sub("S3", "A2", D(2024, 1, 1), D(2025, 1, 31), "5.50", False)),
        sub("S4", "A2", D(2024, 1, 1), D(2025, 1, 20), "7.00", True),                                    # a trial
        sub("S5", "A3", D(2024, 1, 1), D(2025, 12, 31), "1.00", None), sub("S6", "A3", D(2024, 1, 1), D(2026, 1, 1), "2.00", False),
        sub("S7", "A1", D(2025, 1, 1), None, "900.00", False), sub("S8", "A1", D(2024, 1, 1), D(2024, 12, 31), "900.00", False),
        sub("S9", "A99", D(2024, 1, 1), None, "900.00", False), sub("S0", "A1", None, None, "900.00", False),
    ]
    raw = fx.raw_tables(spark, accounts=fx.ACCOUNTS * 2, subscriptions=rows)
    found = sr.committed_revenue_outlook(stage_subscriptions(raw.subscriptions), raw.accounts, "2024-12-31").collect()
    assert [r.month_date for r in found] == [D(2025, m, 1) for m in range(1, 13)]
    assert tuple(found[0])[1:] == (Decimal("218.50"), Decimal("15.50"), Decimal("10.00"), 2)
    assert tuple(found[11])[1:] == (Decimal("203.00"), Decimal("1.00"), Decimal("1.00"), 1)
    for now, following in zip(found, found[1:]):
        assert now.committed_mrr - now.expiring_mrr == following.committed_mrr
    nothing = sr.committed_revenue_outlook(stage_subscriptions(raw.subscriptions).limit(0), raw.accounts, "2024-12-31").collect()
    assert len(nothing) == 12 and {tuple(r)[1:] for r in nothing} == {(0, 0, 0, 0)}


def test_repeated_accounts_change_neither_flags_nor_refunds(spark, tmp_path):
    # A second copy of every account, and an upgrade without and with an expansion.
    for name, accounts in (("once", fx.ACCOUNTS), ("twice", fx.ACCOUNTS * 2)):
        for table, df in fx.raw_tables(spark, accounts=accounts).as_dict().items():
            df.write.parquet(str(tmp_path / name / f"{table}.parquet"))
    for job in (reports.upgrade_flag_vs_expansion, reports.refund_reconciliation):
        once, twice = (sorted(map(tuple, job(spark, str(tmp_path / name)).collect())) for name in ("once", "twice"))
        assert once == twice and once
    refunds = {r.account_id: tuple(r)[1:] for r in reports.refund_reconciliation(spark, str(tmp_path / "twice")).collect()}
    # The detail shows only the latest event of March, and none from before the window.
    assert refunds == {"A2": (Decimal("22.25"), Decimal("17.25"), Decimal("5.00")), "A5": (0, 0, 0)}
    flags = {r.month_date: r for r in reports.upgrade_flag_vs_expansion(spark, str(tmp_path / "twice")).collect()}
    assert (flags[D(2023, 3, 1)].expansion_with_upgrade, flags[D(2023, 4, 1)].upgrade_without_expansion) == (1, 1)
