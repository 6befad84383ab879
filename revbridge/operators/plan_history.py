"""Which plan an account was on at any past day."""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAN = ("plan_tier", "seats", "billing_frequency")
RANK = ("subscription_id", *PLAN)
PERIODS = "account_id string, valid_from int, valid_to int, plan_tier string, seats long, billing_frequency string"


def _periods(table: pa.Table) -> pa.Table:
    """One account's periods from its contracts; days are whole numbers.

    The plan can change only where a contract starts or has ended.  Between two such days it is that of the best
    contract in force, kept on top of a heap.
    """
    rows = sorted(table.to_pylist(), key=lambda r: (r["first"], *((r[c] is not None, r[c]) for c in RANK)))
    days = sorted({r["first"] for r in rows} | {r["last"] + 1 for r in rows if r["last"] is not None})
    periods, in_force, read = [], [], 0
    for day, following in zip(days, [*days[1:], None]):
        while read < len(rows) and rows[read]["first"] == day:
            heappush(in_force, -read)
            read += 1
        while in_force and (last := rows[-in_force[0]]["last"]) is not None and last < day:
            heappop(in_force)
        if not in_force:
            continue
        best = rows[-in_force[0]]
        plan = {c: best[c] for c in PLAN}
        until = None if following is None else following - 1
        if periods and periods[-1]["valid_to"] == day - 1 and all(periods[-1][c] == plan[c] for c in PLAN):
            periods[-1]["valid_to"] = until
        else:
            periods.append({"account_id": best["account_id"], "valid_from": day, "valid_to": until, **plan})
    schema = pa.schema([("account_id", pa.string()), ("valid_from", pa.int32()), ("valid_to", pa.int32()),
                        ("plan_tier", pa.string()), ("seats", pa.int64()), ("billing_frequency", pa.string())])
    return pa.Table.from_pylist(periods, schema)


def account_plan_history(subscriptions: DataFrame) -> DataFrame:
    """Periods of days on which an account's plan stays the same: tier, seats and billing.

    On each day the contract with the latest start counts, ties going to the greater subscription id, then to the
    greater tier, seats and billing, NULL lowest.  ``valid_to`` is NULL for a plan without end, and days without a
    contract belong to no period.  Rows without an account or start are left out, as are those that end before they start.

    Only the best contract of each start and end reaches an account's task, and only if none that starts with it
    ranks higher and lasts as long.  So the rows of an account there are bounded by days, not by its contracts.
    """
    valid = F.col("account_id").isNotNull() & F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    spans = subscriptions.where(valid).groupBy("account_id", F.unix_date("start_date").alias("first"), F.unix_date("end_date").alias("last"))
    best = spans.agg(F.max(F.struct(*RANK)).alias("best"))
    longer = Window.partitionBy("account_id", "first").orderBy(F.desc_nulls_first("last")).rowsBetween(Window.unboundedPreceding, -1)
    seen = best.withColumn("above", F.max("best").over(longer)).where(F.col("above").isNull() | (F.col("best") > F.col("above")))
    periods = seen.select("account_id", "first", "last", "best.*").groupBy("account_id").applyInArrow(_periods, PERIODS)
    return periods.select("account_id", F.date_from_unix_date("valid_from").alias("valid_from"),
                          F.date_from_unix_date("valid_to").alias("valid_to"), *PLAN)
