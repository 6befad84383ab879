"""Volume and distribution monitor over the monthly MRR bridge.

Each month's bridge figures and movement mix are compared with the same
figures over the preceding months; a month is flagged when a figure lies far
outside its recent range.  The bridge has one row per month, so every window
here sees only as many rows as the reporting window has months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASELINE_MONTHS = 6
MIN_HISTORY = 3
Z_LIMIT = 3.0
MIN_CHANGE = 0.01

AMOUNTS = ("ending_mrr", "net_new_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr",
           "reactivation_mrr")
COUNTS = ("ending_active_account_count", "new_account_count", "expansion_account_count",
          "contraction_account_count", "churned_account_count", "reactivation_account_count")
SHARES = ("new_account_count", "expansion_account_count", "contraction_account_count",
          "churned_account_count", "reactivation_account_count")


def bridge_metrics(monthly: DataFrame) -> DataFrame:
    """The bridge in long form: one row per month and metric, amounts, counts and mix shares."""
    active = F.greatest(F.col("ending_active_account_count").cast(T.DoubleType()), F.lit(1.0))
    metrics = (
        [(name, F.col(name).cast(T.DoubleType())) for name in AMOUNTS]
        + [(name, F.col(name).cast(T.DoubleType())) for name in COUNTS]
        + [(f"{name}_share", F.col(name).cast(T.DoubleType()) / active) for name in SHARES]
        + [("ending_mrr_growth", F.when(F.col("beginning_mrr") != 0,
                                        (F.col("ending_mrr") - F.col("beginning_mrr")).cast(T.DoubleType())
                                        / F.col("beginning_mrr").cast(T.DoubleType())))]
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), v.alias("value")) for n, v in metrics]))
    return monthly.select("month_date", stacked.alias("m")).select("month_date", "m.metric", "m.value")


def mrr_volume_monitor(monthly: DataFrame, baseline_months: int = BASELINE_MONTHS,
                       min_history: int = MIN_HISTORY, z_limit: float = Z_LIMIT,
                       min_change: float = MIN_CHANGE) -> DataFrame:
    """Per month and metric: value, trailing baseline, z-score and whether the month is flagged.

    After a flat baseline there is no z-score; then any change above ``min_change`` is flagged.

    Also flags any month whose bridge does not reconcile (beginning plus net
    new differs from ending), which a volume check alone would miss.
    """
    long = bridge_metrics(monthly)
    trailing = Window.partitionBy("metric").orderBy("month_date").rowsBetween(-baseline_months, -1)
    with_base = long.select(
        "month_date", "metric", "value",
        F.avg("value").over(trailing).alias("baseline_mean"),
        F.stddev_samp("value").over(trailing).alias("baseline_std"),
        F.count("value").over(trailing).alias("history"),
    )
    z = F.when(F.col("baseline_std") > 0, (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std"))
    flagged = with_base.withColumn("z_score", z).withColumn(
        "is_anomaly",
        (F.col("history") >= min_history) & F.coalesce(
            F.when(F.col("baseline_std") > 0, F.abs(F.col("z_score")) > z_limit)
            .otherwise(F.abs(F.col("value") - F.col("baseline_mean")) > min_change), F.lit(False)),
    )
    gap = (F.col("beginning_mrr") + F.col("net_new_mrr") - F.col("ending_mrr")).cast(T.DoubleType())
    reconcile = monthly.select(
        "month_date", F.lit("bridge_gap").alias("metric"), gap.alias("value"),
        F.lit(0.0).alias("baseline_mean"), F.lit(0.0).alias("baseline_std"),
        F.lit(None).cast(T.LongType()).alias("history"), F.lit(None).cast(T.DoubleType()).alias("z_score"),
        (F.abs(gap) > 0.01).alias("is_anomaly"),
    )
    return flagged.unionByName(reconcile).select(
        "month_date", "metric", "value", "baseline_mean", "baseline_std", "z_score", "is_anomaly")
