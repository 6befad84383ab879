"""Choosing one valid copy of every subscription, with a reason for each row that is set aside.

The billing system sends a subscription again when it was corrected. A later ``end_date`` marks the later copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revbridge.schemas import RAW_SCHEMAS

COLUMNS = RAW_SCHEMAS["subscriptions"].fieldNames()

# What the copies of one subscription must agree on to count as one row.
IDENTITY = ("account_id", "start_date", "mrr_amount", "is_trial")


def judge_copies(subscriptions: DataFrame) -> DataFrame:
    """Each distinct subscription row with ``copies``, how often it occurs, and ``reason``, NULL for rows to use.

    Rows with a negative amount are set aside first.  Of the rest, the rows of a subscription with the latest
    end date are its corrected copy, a NULL end being the earliest.  If these disagree on the account, start,
    amount or trial flag, none can be trusted and all are set aside; else one of them stays.  Equal rows are
    counted before they are shuffled by subscription, so a row delivered very often moves once.  Rows without a
    subscription id are copies only of equal rows.
    """
    rows = subscriptions.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    unnamed = F.when(F.col("subscription_id").isNull(), F.xxhash64(*COLUMNS))
    same = Window.partitionBy("subscription_id", unnamed)
    negative = F.coalesce(F.col("mrr_amount") < 0, F.lit(False))
    end = F.coalesce("end_date", F.lit("0001-01-01").cast("date"))
    identity = F.struct(*IDENTITY)
    latest = F.when(F.col("_latest"), identity)
    best = same.orderBy(F.desc("_latest"), *[F.desc(c) for c in COLUMNS])
    reason = (
        F.when(negative, "negative_amount")
        .when(~F.col("_latest"), "superseded")
        .when(~F.col("_least").eqNullSafe(F.col("_most")), "conflicting_copies")
        .when(F.col("_place") > 1, "repeated_copy")
    )
    return (
        rows.withColumn("_end", F.max(F.when(~negative, end)).over(same))
        .withColumn("_latest", ~negative & (end == F.col("_end")))
        .withColumn("_least", F.min(latest).over(same))
        .withColumn("_most", F.max(latest).over(same))
        .withColumn("_place", F.row_number().over(best))
        .select(*COLUMNS, "copies", reason.alias("reason"))
    )


def usable(judged: DataFrame) -> DataFrame:
    """One row for every subscription with a valid copy, with the raw columns."""
    return judged.where(F.col("reason").isNull()).select(*COLUMNS)


def set_aside(judged: DataFrame) -> DataFrame:
    """The rows not used: raw columns, ``reason`` and ``copies``, the number of equal rows it stands for."""
    spare = F.when(F.col("reason").isNull(), F.col("copies") - 1).otherwise(F.col("copies"))
    return judged.select(*COLUMNS, F.coalesce("reason", F.lit("repeated_copy")).alias("reason"),
                         spare.alias("copies")).where(F.col("copies") > 0)
