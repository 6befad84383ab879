"""Row-selection helpers over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], rank_by: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """The top row of each key: the row whose ``rank_by`` values are greatest, compared in order.

    Written as ``max`` over a struct, so it aggregates map-side and a key
    with very many rows is reduced before it is shuffled, instead of being
    sorted whole in one task.  Put a tie-breaker last in ``rank_by``;
    NULLs compare lowest, so wrap a nullable ranking column as
    ``(col.isNotNull(), col)`` to rank NULLs last.
    """
    ranked = F.max(F.struct(*[c.alias(f"_r{i}") for i, c in enumerate(rank_by)],
                            *[F.col(p).alias(p) for p in payload])).alias("_top")
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    out = df.groupBy(*key_cols).agg(ranked)
    key_names = [c for c in out.columns if c != "_top"]
    return out.select(*key_names, *[F.col(f"_top.{p}").alias(p) for p in payload])


def with_months(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """``rows`` with the other columns of ``facts``, which has one row per ``account_id`` and ``month_date``.

    An account's facts are joined as one map by month, so ``rows`` stay partitioned by account and tasks don't grow
    with the tables.  Both sides are merged: facts grow with the number of accounts, and a broadcast of them would
    pass through the Spark driver.  Without facts the columns are NULL.
    """
    figures = F.struct(*[c for c in facts.columns if c not in ("account_id", "month_date")])
    by_month = F.map_from_entries(F.collect_list(F.struct("month_date", figures)))
    maps = facts.where(F.col("month_date").isNotNull()).groupBy("account_id").agg(by_month.alias("_months"))
    joined = rows.join(maps.hint("merge"), "account_id", "left")
    return joined.withColumn("_facts", F.try_element_at("_months", F.col("month_date"))).select("*", "_facts.*").drop("_months", "_facts")


def union_all(frames) -> DataFrame:
    """Union DataFrames with the same columns, matched by name (duplicates kept)."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
