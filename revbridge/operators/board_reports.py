"""Reports for the board: cohort retention, the bridge in annual revenue, and what drove or corrected its figures.

``account_months`` has one row per distinct account and window month, with MRR and movement; subscriptions are staged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revbridge.functions import month_of
from revbridge.operators import revenue as rev
from revbridge.schemas import MONEY, MONEY_SUM
from revbridge.session import pin_table
from revbridge.settings import DEFAULT_END_MONTH, DEFAULT_START_MONTH, check_window

RETENTION_MONTHS = (3, 6, 12)


def net_revenue_retention_by_cohort(cohorts: DataFrame) -> DataFrame:
    """What each first-revenue cohort pays 3, 6 and 12 months on, as a share of what it paid at first.

    ``cohorts`` has a row for every month of a cohort up to the end of the window, so a share is NULL only where its
    month lies after the window.
    """
    after = lambda months: F.max(F.when(F.col("months_since") == months, F.col("cohort_mrr")))
    shares = [(after(n).cast("double") / after(0).cast("double")).alias(f"nrr_{n}m") for n in RETENTION_MONTHS]
    return cohorts.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("cohort_size"), after(0).alias("starting_mrr"), *shares)


def annual_revenue() -> Column:
    """A subscription's ARR: none for trials, as stated if billed annually, else twelve times its MRR."""
    stated = F.when(F.col("billing_frequency") == "annual", F.col("arr_amount"))
    return F.when(F.col("is_trial"), F.lit(0)).otherwise(F.coalesce(stated, 12 * F.col("mrr_amount"))).cast(MONEY)


def arr_bridge_annual(subscriptions: DataFrame, account_ids: DataFrame, start_month=DEFAULT_START_MONTH,
                      end_month=DEFAULT_END_MONTH) -> DataFrame:
    """The bridge per calendar year in annual recurring revenue, each account's changes typed month by month."""
    contracts = subscriptions.withColumn("revenue_mrr_amount", annual_revenue())
    monthly = rev.mrr_waterfall_monthly(rev.with_movements(rev.account_monthly_mrr(account_ids, contracts, start_month, end_month, each_once=True)))
    movements = [f"{name}_mrr" for name in ("new", "expansion", "contraction", "churned", "reactivation", "net_new")]
    years = monthly.groupBy(F.year("month_date").alias("year")).agg(
        F.min_by("beginning_mrr", "month_date").alias("opening_arr"),
        *[F.sum(name).cast(MONEY_SUM).alias(name.replace("_mrr", "_arr")) for name in movements],
        F.max_by("ending_mrr", "month_date").alias("closing_arr"),
        F.max_by("ending_active_account_count", "month_date").alias("closing_account_count"))
    return years.orderBy("year")


def _moved(paid: DataFrame, day: str, month: Column, amount: Column, other_day: str, next_to: int, names: tuple[str, str]) -> DataFrame:
    """``paid`` rows as changes of ``month``, the first of ``names`` if another contract's ``other_day`` adjoins ``day``.

    Contracts are reduced to the least and greatest id per account and day first, which is enough to tell whether
    another one is there.  They are about as many as the contracts, though Spark expects few, so they aren't broadcast.
    """
    identity = F.struct("subscription_id")
    near = (
        paid.where(F.col(other_day).isNotNull())
        .select("account_id", "subscription_id", F.explode(F.array(F.col(other_day), F.date_add(other_day, next_to))).alias("day"))
        .groupBy("account_id", "day").agg(F.min(identity).alias("least"), F.max(identity).alias("greatest"))
    )
    moved = paid.select("account_id", "subscription_id", F.col(day).alias("day"), month.alias("month_date"), amount.alias("change"))
    own = lambda end: F.col(f"{end}.subscription_id").eqNullSafe(F.col("subscription_id"))
    adjoins = F.col("least").isNotNull() & ~(own("least") & own("greatest"))
    return moved.join(near.hint("merge"), ["account_id", "day"], "left").select(
        "account_id", "month_date", "change", F.when(adjoins, names[0]).otherwise(names[1]).alias("driver"))


def mrr_change_drivers(subscriptions: DataFrame, account_months: DataFrame, start_month=DEFAULT_START_MONTH,
                       end_month=DEFAULT_END_MONTH) -> DataFrame:
    """The contracts behind each month's movements: added, renewed, replaced or lost, with accounts and MRR.

    A contract changes revenue twice at most, in its first month and in the one after its last, so none is repeated
    per month.  A contract that adjoins another of the same account is a renewal where it starts and replaced where
    it ends.  Per month and movement type the changes add up to the movements' MRR.  Account-months are too many to broadcast.
    """
    start, end = check_window(start_month, end_month)
    first, last = month_of("start_date"), month_of("end_date")
    active = first.isNotNull() & (last.isNull() | (first <= last))
    paid, amount = subscriptions.where(F.col("revenue_mrr_amount") != 0), F.col("revenue_mrr_amount")
    coming = _moved(paid, "start_date", F.when(active, first), amount, "end_date", 1, ("renewal", "added"))
    going = _moved(paid, "end_date", F.when(active, F.add_months(last, 1)), -amount, "start_date", -1, ("replaced", "lost"))
    changes = coming.union(going).where((F.col("month_date") > F.lit(start)) & (F.col("month_date") <= F.lit(end)))
    types = account_months.select("account_id", "month_date", "movement_type")
    return changes.join(types.hint("merge"), ["account_id", "month_date"]).groupBy("month_date", "movement_type", "driver").agg(
        F.count_distinct("account_id").alias("accounts"), F.sum("change").cast(MONEY_SUM).alias("mrr_change"))


def mrr_restatement(subscriptions: DataFrame, account_ids: DataFrame, start_month=DEFAULT_START_MONTH,
                    end_month=DEFAULT_END_MONTH) -> DataFrame:
    """Account-months whose MRR or movement changed because subscriptions were corrected after publication.

    Rows that share a subscription id are its copies; the one with the earliest end was published, the one with the
    latest corrects it, no end being the earliest.  Equal rows count once, and rows without an id are no copies.
    Only accounts with a corrected subscription are worked out, in both versions.
    """
    rows = subscriptions.distinct()
    copies = Window.partitionBy("subscription_id", F.when(F.col("subscription_id").isNull(), F.xxhash64(*rows.columns)))
    ends = F.struct("end_date")
    rows = rows.withColumn("published", F.min(ends).over(copies)).withColumn("restated", F.max(ends).over(copies))
    corrected = rows.where(~F.col("published.end_date").eqNullSafe(F.col("restated.end_date"))).select("account_id").distinct()
    rows = pin_table(rows.join(corrected, "account_id", "left_semi"), "corrected-subscriptions")
    known = pin_table(account_ids.join(corrected, "account_id", "left_semi"), "corrected-accounts")

    def version(name: str) -> DataFrame:
        kept = rows.where(F.col("end_date").eqNullSafe(F.col(f"{name}.end_date")))
        changes = rev.with_movements(rev.account_monthly_mrr(known, kept, start_month, end_month))
        return changes.select("account_id", "month_date", F.col("current_mrr").alias(f"{name}_mrr"), F.col("movement_type").alias(f"{name}_movement"))

    both = version("published").join(version("restated").hint("merge"), ["account_id", "month_date"])
    differs = (F.col("published_mrr") != F.col("restated_mrr")) | (F.col("published_movement") != F.col("restated_movement"))
    return both.where(differs).select(
        "account_id", "month_date", "published_mrr", "restated_mrr",
        (F.col("restated_mrr") - F.col("published_mrr")).cast(MONEY_SUM).alias("mrr_correction"), "published_movement", "restated_movement")


EARLY_MONTHS, SETTLED_AFTER, RETAINED_AFTER = 3, 3, 12


def early_feature_retention(account_months: DataFrame, usage: DataFrame, subscriptions: DataFrame,
                            start_month=DEFAULT_START_MONTH, end_month=DEFAULT_END_MONTH) -> DataFrame:
    """Twelve-month retention of new accounts by whether they used a feature in their first three months.

    Counted are accounts that first paid after the window's first month, at least twelve months before its end, and
    still paid three months later.  Usage is reduced to distinct features per subscription and month before it moves.
    """
    start, end = check_window(start_month, end_month)
    first = F.min(F.when(F.col("mrr") > 0, F.col("month_date"))).over(Window.partitionBy("account_id"))
    paid_after = lambda n: F.bool_or((F.col("month_date") == F.add_months("cohort_month", n)) & (F.col("mrr") > 0))
    counted = (
        account_months.select("account_id", "month_date", "mrr", first.alias("cohort_month"))
        .where((F.col("cohort_month") > F.lit(start)) & (F.col("cohort_month") <= F.add_months(F.lit(end), -RETAINED_AFTER)))
        .groupBy("account_id", "cohort_month").agg(paid_after(SETTLED_AFTER).alias("settled"), paid_after(RETAINED_AFTER).alias("retained"))
        .where("settled")
    )
    used = usage.where(F.col("feature_name").isNotNull()).select("subscription_id", month_of("usage_date").alias("month"), "feature_name").distinct()
    used = used.join(subscriptions.select("subscription_id", "account_id").distinct().hint("merge"), "subscription_id")
    early = (F.col("month") >= F.col("cohort_month")) & (F.col("month") < F.add_months("cohort_month", EARLY_MONTHS))
    users = used.join(counted.hint("merge"), "account_id").where(early).select("account_id", "feature_name", "retained").distinct()
    features = users.groupBy("feature_name").agg(F.count(F.lit(1)).alias("using"), F.count_if("retained").alias("kept"))
    # Two totals, the same for every feature.
    everyone, kept = counted.agg(F.count(F.lit(1))).scalar(), counted.agg(F.count_if("retained")).scalar()
    compared = features.select("*", (everyone - F.col("using")).alias("others"), (kept - F.col("kept")).alias("others_kept"))
    return compared.select(
        "feature_name", F.col("using").alias("using_accounts"), F.col("others").alias("other_accounts"),
        (F.col("kept") / F.col("using")).alias("retention_using"),
        F.when(F.col("others") > 0, F.col("others_kept") / F.col("others")).alias("retention_others"))
