"""MRR waterfall: month spine, subscription months, account MRR, movements, bridge.

Plan shape, and why:

* Subscriptions are expanded to their active months with a per-row
  ``explode(sequence(...))`` clipped to the window, instead of testing every
  subscription against every month.  Cost follows the output and no join or
  shuffle is needed.
* The dense account-month grid is generated the same way from the accounts
  (24 months per account row by default) and summed up with the subscriptions,
  so neither a cross join nor a join of account-months is planned.
* Accounts and subscriptions are dealt to tasks by account before they are
  expanded.  They move once, unexpanded, and the number of tasks follows their
  number, so no task holds more account-months as the data grows.  Sums and
  windows per account need no further shuffle and see at most one row per
  month and account listing.
* The latest churn event per account-month is a ``max`` over a struct, which
  also aggregates map-side; no per-key sort of all events is needed.
* The monthly bridge is two partial aggregations: account-month, then month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import latest_per_key, month_of, window_months, with_months, zero_if_null
from revbridge.schemas import MONEY, MONEY_SUM
from revbridge.settings import DEFAULT_END_MONTH, DEFAULT_START_MONTH, check_window

def month_spine(spark: SparkSession, start_month=DEFAULT_START_MONTH, end_month=DEFAULT_END_MONTH) -> DataFrame:
    """One row per month of the window, both bounds included."""
    start, end = check_window(start_month, end_month)
    return spark.range(1).select(F.explode(window_months(start, end)).alias("month_date"))


def _active_months(start_col: str, end_col: str, start: dt.date, end: dt.date) -> Column:
    """Months of the window a [start, end] validity interval touches, as an array.

    A row is active in month m when start <= last day of m and (end is NULL or
    end >= m).  That is the month range [trunc(start), trunc(end)] clipped to
    the window.  A NULL start gives no months, and so does an interval whose
    end lies in an earlier month than its start.
    """
    first = F.greatest(F.trunc(F.col(start_col), "month"), F.lit(start))
    last = F.least(F.coalesce(F.trunc(F.col(end_col), "month"), F.lit(end)), F.lit(end))
    has_months = F.col(start_col).isNotNull() & (first <= last)
    return F.when(has_months, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast(T.ArrayType(T.DateType()))
    )


def subscription_months(subscriptions: DataFrame, start_month=DEFAULT_START_MONTH,
                        end_month=DEFAULT_END_MONTH) -> DataFrame:
    """One row per staged subscription row and window month it is active in.

    ``mrr_amount`` is the trial-zeroed revenue; one day of overlap earns the
    whole month (no proration) and ``end_date`` is inclusive.
    """
    start, end = check_window(start_month, end_month)
    return subscriptions.select(
        "subscription_id",
        "account_id",
        F.explode(_active_months("start_date", "end_date", start, end)).alias("month_date"),
        "plan_tier",
        "seats",
        "is_trial",
        "billing_frequency",
        "upgrade_flag",
        "downgrade_flag",
        "churn_flag",
        F.col("revenue_mrr_amount").cast(MONEY).alias("mrr_amount"),
    )


# Subscription and account rows that one task expands to months.  Each becomes up to one row per window month.
ROWS_PER_TASK = 8_000


def account_monthly_mrr(accounts: DataFrame, subscriptions: DataFrame, start_month=DEFAULT_START_MONTH,
                        end_month=DEFAULT_END_MONTH, each_once: bool = False) -> DataFrame:
    """Dense account-by-month MRR grid, zero-filled.

    ``accounts`` and ``subscriptions`` are staged.  Subscriptions of unknown or NULL accounts fall out.  An account
    listed k times yields k identical rows per month, or one if ``each_once``.

    Accounts join the totals as rows of their own that are active in every month, so the grid needs no join.  The
    input is counted first: the number of tasks follows it, which bounds the months that each of them holds.  The
    result stays partitioned by account.
    """
    start, end = check_window(start_month, end_month)
    tasks = 1 + (accounts.count() + subscriptions.count()) // ROWS_PER_TASK
    episodes = subscriptions.where(F.col("account_id").isNotNull()).select(
        "account_id", "start_date", "end_date", "subscription_id", "upgrade_flag", "downgrade_flag",
        F.col("revenue_mrr_amount").cast(MONEY).alias("mrr_amount"), F.lit(0).alias("listed"))
    listings = accounts.select("account_id", F.lit(start).alias("start_date"), F.lit(end).alias("end_date"), F.lit(1).alias("listed"))
    rows = episodes.unionByName(listings, allowMissingColumns=True).repartition(tasks, "account_id")
    totals = (
        rows.withColumn("month_date", F.explode(_active_months("start_date", "end_date", start, end)))
        .groupBy("account_id", "month_date")
        .agg(
            F.sum("mrr_amount").alias("mrr"),
            F.count_distinct("subscription_id").alias("active_subscription_count"),
            F.count_if(F.col("upgrade_flag")).alias("upgrade_event_count"),
            F.count_if(F.col("downgrade_flag")).alias("downgrade_event_count"),
            F.sum("listed").alias("listings"),
        )
        .where(F.col("listings") > 0)
    )
    if not each_once:
        totals = totals.withColumn("listing", F.explode(F.sequence(F.lit(1).cast("long"), "listings")))
    return totals.select(
        "account_id", "month_date", zero_if_null("mrr", MONEY_SUM).alias("mrr"),
        "active_subscription_count", "upgrade_event_count", "downgrade_event_count")


def classify_movement(prior: Column, current: Column, had_mrr: Column) -> Column:
    """Movement type of one account-month; the first matching rule wins."""
    return (
        F.when((prior == 0) & (current == 0), F.lit("no_activity"))
        .when((prior == 0) & (current > 0) & ~had_mrr, F.lit("new"))
        .when((prior == 0) & (current > 0) & had_mrr, F.lit("reactivation"))
        .when((prior > 0) & (current == 0), F.lit("churn"))
        .when((prior > 0) & (current > prior), F.lit("expansion"))
        .when((prior > 0) & (current < prior), F.lit("contraction"))
        .otherwise(F.lit("retained"))
    )


def with_movements(account_monthly: DataFrame) -> DataFrame:
    """Add prior/current MRR, the delta, the earlier-MRR flag and the movement type.

    History starts with the window: the first month's prior MRR is 0, and
    ``had_mrr_in_earlier_month`` only looks at earlier rows of the window.
    Both windows share one partitioning and one sort; other columns are kept.
    """
    by_month = Window.partitionBy("account_id").orderBy("month_date")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    prior = zero_if_null(F.lag("mrr").over(by_month), MONEY_SUM)
    had = F.coalesce(F.bool_or(F.col("mrr") > 0).over(earlier), F.lit(False))
    return (
        account_monthly.withColumn("prior_mrr", prior)
        .withColumn("current_mrr", F.col("mrr").cast(MONEY_SUM))
        .withColumn("had_mrr_in_earlier_month", had)
        .withColumn("mrr_delta", (F.col("current_mrr") - F.col("prior_mrr")).cast(MONEY_SUM))
        .withColumn("movement_type", classify_movement(
            F.col("prior_mrr"), F.col("current_mrr"), F.col("had_mrr_in_earlier_month")))
    )


def account_mrr_changes(account_monthly: DataFrame) -> DataFrame:
    """Compare each account-month with the previous one and classify the change."""
    return with_movements(account_monthly).select(
        "account_id", "month_date", "prior_mrr", "current_mrr", "mrr_delta",
        "had_mrr_in_earlier_month", "movement_type",
    )


def latest_churn_per_month(churn_events: DataFrame, start_month=DEFAULT_START_MONTH,
                           end_month=DEFAULT_END_MONTH) -> DataFrame:
    """The latest staged churn event of each account and window month.

    Latest means greatest ``churn_date``, ties broken by the greater
    ``churn_event_id`` as text.  Events with a NULL date never match.
    """
    start, end = check_window(start_month, end_month)
    in_window = churn_events.where(
        F.col("churn_date").isNotNull() & F.col("churn_date").between(F.lit(start), F.last_day(F.lit(end))))
    top = latest_per_key(
        in_window,
        ["account_id", month_of("churn_date").alias("month_date")],
        [F.col("churn_date"), F.col("churn_event_id")],
        ["reason_code", "refund_amount_usd", "preceding_upgrade_flag", "preceding_downgrade_flag"],
    )
    return top.select(
        "account_id",
        "month_date",
        F.col("reason_code").alias("churn_reason_code"),
        F.col("refund_amount_usd").cast(MONEY).alias("churn_refund_amount_usd"),
        F.col("preceding_upgrade_flag").alias("churn_preceded_by_upgrade"),
        F.col("preceding_downgrade_flag").alias("churn_preceded_by_downgrade"),
    )


DETAIL_COLUMNS = (
    "account_id", "month_date", "industry", "country", "signup_plan_tier", "referral_source",
    "prior_mrr", "current_mrr", "mrr_delta", "movement_type", "churn_reason_code",
    "churn_refund_amount_usd", "churn_preceded_by_upgrade", "churn_preceded_by_downgrade",
)


def mrr_waterfall_detail(changes: DataFrame, accounts: DataFrame, churn_events: DataFrame,
                         start_month=DEFAULT_START_MONTH, end_month=DEFAULT_END_MONTH) -> DataFrame:
    """Movements with account attributes and the month's latest churn event.

    Each movement row pairs with every account row of its id, so an account
    listed k times gives k*k rows per month.  Churn context lands on any
    movement type in the event's month.  An account's events are joined as one
    map by month, so movements stay partitioned by account.  Accounts and events
    are merged in that order instead of being broadcast: they grow with the number
    of accounts, and a broadcast passes through the Spark driver.
    """
    attributes = accounts.select("account_id", "industry", "country", "signup_plan_tier", "referral_source")
    churn = latest_churn_per_month(churn_events, start_month, end_month)
    return with_months(changes.join(attributes.hint("merge"), "account_id", "left"), churn).select(*DETAIL_COLUMNS)


BRIDGE_TYPES = ("new", "expansion", "contraction", "churn", "reactivation")
BRIDGE_NAMES = {"new": "new", "expansion": "expansion", "contraction": "contraction",
                "churn": "churned", "reactivation": "reactivation"}

MONTHLY_COLUMNS = (
    "month_date", "beginning_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr",
    "reactivation_mrr", "new_account_count", "expansion_account_count", "contraction_account_count",
    "churned_account_count", "reactivation_account_count", "ending_active_account_count",
    "net_new_mrr", "ending_mrr",
)


def with_listing_weight(changes: DataFrame) -> DataFrame:
    """Add ``weight``: how many detail rows each movement row stands for.

    A movement row of an account listed k times pairs with k account rows in
    the detail, and such an account has k movement rows per month.  The
    window reuses the partitioning and sort of :func:`account_mrr_changes`.
    """
    return changes.withColumn(
        "weight", F.count(F.lit(1)).over(Window.partitionBy("account_id", "month_date"))
    )


def mrr_waterfall_monthly(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """The monthly bridge from beginning to ending MRR, in month order.

    ``detail`` holds account-month movement rows (the waterfall detail, or
    movements with a ``weight`` column counting the detail rows each stands
    for).  Amounts are summed per movement type; account counts are distinct
    accounts, computed by first reducing to one row per account and month, so
    no multi-distinct expansion is planned.
    """
    w = F.col(weight) if weight else F.lit(1)
    per_account = detail.groupBy("month_date", "account_id").agg(
        *[F.sum(F.when(F.col("movement_type") == t, F.col("mrr_delta") * w)).alias(f"{t}_amount")
          for t in BRIDGE_TYPES],
        *[F.max(F.col("movement_type") == t).alias(f"is_{t}") for t in BRIDGE_TYPES],
        F.max(F.col("current_mrr") > 0).alias("is_active"),
        F.sum(F.col("current_mrr") * w).alias("ending_amount"),
    )
    amounts = {t: zero_if_null(F.sum(f"{t}_amount"), MONEY_SUM) for t in BRIDGE_TYPES}
    monthly = per_account.groupBy("month_date").agg(
        *[amounts[t].alias(f"{BRIDGE_NAMES[t]}_mrr") for t in BRIDGE_TYPES],
        *[F.count_if(F.col(f"is_{t}")).alias(f"{BRIDGE_NAMES[t]}_account_count") for t in BRIDGE_TYPES],
        F.count_if(F.col("is_active")).alias("ending_active_account_count"),
        zero_if_null(F.sum("ending_amount"), MONEY_SUM).alias("ending_mrr"),
    )
    by_month = Window.orderBy("month_date")
    net_new = sum((F.col(f"{BRIDGE_NAMES[t]}_mrr") for t in BRIDGE_TYPES), F.lit(0).cast(MONEY_SUM))
    return (
        monthly.withColumn("beginning_mrr", zero_if_null(F.lag("ending_mrr").over(by_month), MONEY_SUM))
        .withColumn("net_new_mrr", net_new.cast(MONEY_SUM))
        .select(
            "month_date",
            F.col("beginning_mrr").cast(MONEY_SUM).alias("beginning_mrr"),
            *[F.col(f"{BRIDGE_NAMES[t]}_mrr").cast(MONEY_SUM) for t in BRIDGE_TYPES],
            *[F.col(f"{BRIDGE_NAMES[t]}_account_count").cast(T.LongType()) for t in BRIDGE_TYPES],
            F.col("ending_active_account_count").cast(T.LongType()),
            "net_new_mrr",
            F.col("ending_mrr").cast(MONEY_SUM),
        )
        .orderBy("month_date")
    )
