"""Full rebuild of the marts, exact-copy removal and bad-row quarantine jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import union_all
from revbridge.operators import accounts as acct
from revbridge.operators import revenue as rev
from revbridge.operators.usage_reports import USAGE_COLUMNS, copy_counts, split_copies
from revbridge.plans.checks import checked_datasets, quality_report
from revbridge.plans.model import RevenueModel
from revbridge.schemas import RAW_SCHEMAS, ROW_KEYS
from revbridge.session import fresh_folder, pin_table
from revbridge.settings import (
    BILLING_FREQUENCIES,
    DEFAULT_END_MONTH,
    DEFAULT_START_MONTH,
    MART_NAMES,
    PLAN_TIERS,
    TICKET_PRIORITIES,
)
from revbridge.sources import RawTables
from revbridge.sources.marts import read_mart, write_marts

MART_COLUMNS = {
    "dim_accounts": acct.DIM_COLUMNS,
    "fct_mrr_waterfall": rev.DETAIL_COLUMNS,
    "fct_mrr_waterfall_monthly": rev.MONTHLY_COLUMNS,
    "fct_support_tickets": acct.TICKET_FACT_COLUMNS,
    "fct_feature_usage_monthly": acct.USAGE_MONTHLY_COLUMNS,
}


def register_views(datasets: dict[str, DataFrame]) -> None:
    """Make datasets queryable by name in Spark SQL without storing them."""
    for name, df in datasets.items():
        df.createOrReplaceTempView(name)


def build_intermediates(model: RevenueModel) -> dict[str, DataFrame]:
    """The account-month grid and its movements, each computed once and stored in the shared folder.

    Both feed the detail, the bridge and the checks; storing them cuts the
    lineage, so nothing recomputes the grid and a lost executor does not
    replay it.
    """
    monthly_mrr = pin_table(model.account_monthly_mrr, "refresh-account-monthly")
    movements = pin_table(rev.with_listing_weight(rev.account_mrr_changes(monthly_mrr)), "refresh-movements")
    return {"int_account_monthly_mrr": monthly_mrr, "int_account_mrr_movements": movements}


def build_marts(model: RevenueModel, intermediates: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The five marts, built from the stored intermediates."""
    intermediates = intermediates or build_intermediates(model)
    movements = intermediates["int_account_mrr_movements"]
    changes = movements.drop("weight")
    return {
        "dim_accounts": model.dim_accounts,
        "fct_mrr_waterfall": rev.mrr_waterfall_detail(changes, model.stg_accounts, model.stg_churn_events,
                                                      model.start_month, model.end_month),
        "fct_mrr_waterfall_monthly": rev.mrr_waterfall_monthly(movements, weight="weight"),
        "fct_support_tickets": model.support_ticket_facts,
        "fct_feature_usage_monthly": model.feature_usage_monthly,
    }


def full_refresh(model: RevenueModel, destination: str) -> tuple[DataFrame, DataFrame]:
    """Stage, derive, replace the five marts, then run the declared checks on the stored marts.

    Returns the per-mart row counts and the check report (also stored as
    ``quality_report`` beside the marts).  Check failures are reported; they
    neither stop nor undo the write.
    """
    spark = model.spark
    intermediates = build_intermediates(model)
    changes = intermediates["int_account_mrr_movements"].drop("weight")
    register_views({
        "stg_accounts": model.stg_accounts, "stg_subscriptions": model.stg_subscriptions,
        "stg_feature_usage": model.stg_feature_usage, "stg_support_tickets": model.stg_support_tickets,
        "stg_churn_events": model.stg_churn_events, "int_month_spine": model.month_spine,
        "int_subscription_monthly": model.subscription_months,
        "int_account_monthly_mrr": intermediates["int_account_monthly_mrr"],
        "int_account_mrr_changes": changes,
    })
    counts = write_marts(build_marts(model, intermediates), destination)
    stored = {name: read_mart(spark, destination, name, MART_COLUMNS[name]) for name in MART_NAMES}
    checked = checked_datasets(model, stored, intermediates={
        "int_account_monthly_mrr": intermediates["int_account_monthly_mrr"],
        "int_account_mrr_changes": changes,
    })
    report = quality_report(checked)
    report.write.mode("overwrite").parquet(f"{destination.rstrip('/')}/quality_report")
    counts_df = spark.createDataFrame([(n, counts[n]) for n in MART_NAMES], "mart_name string, row_count bigint")
    return counts_df, spark.read.parquet(f"{destination.rstrip('/')}/quality_report")


def mart_full_refresh(spark: SparkSession, location: str, destination: str | None = None,
                      start_month=DEFAULT_START_MONTH, end_month=DEFAULT_END_MONTH) -> DataFrame:
    """Rebuild the marts from the raw tables under ``location``; one row per mart with its row count."""
    destination = destination or fresh_folder(spark, "marts")
    counts, _ = full_refresh(RevenueModel.load(spark, location, start_month, end_month), destination)
    return counts


def usage_exact_dedupe(spark: SparkSession, location: str, destination: str | None = None) -> DataFrame:
    """Write usage with re-delivered copies removed, and the surplus copies with their count.

    Stores ``feature_usage_deduplicated`` and ``feature_usage_copies`` under
    ``destination`` and returns the deduplicated table as stored.
    """
    destination = (destination or fresh_folder(spark, "usage-dedupe")).rstrip("/")
    usage = RevenueModel.load(spark, location).raw.feature_usage
    counted = pin_table(copy_counts(usage), "usage-copy-counts")
    unique_rows, surplus = split_copies(counted)
    surplus.write.mode("overwrite").parquet(f"{destination}/feature_usage_copies")
    unique_rows.write.mode("overwrite").parquet(f"{destination}/feature_usage_deduplicated")
    return spark.read.parquet(f"{destination}/feature_usage_deduplicated").select(*USAGE_COLUMNS)


def _present(parent: DataFrame, field: str, alias: str) -> DataFrame:
    """The distinct parent keys, stored so that Spark can split the join of a key with very many children."""
    keys = parent.select(F.col(field).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    return pin_table(keys, "parent-keys").withColumn(f"{alias}_found", F.lit(True))


def row_failures(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each raw table with a ``failed_checks`` array naming the row-level checks it fails.

    Value lists compare exactly; a NULL value passes list, range and parent
    checks.  Parent lookups are left joins to distinct parent keys, so no
    child row is multiplied.
    """
    def not_null(c):
        return F.when(F.col(c).isNull(), F.lit(f"{c}:not_null"))

    def accepted(c, values):
        return F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.lit(f"{c}:accepted_values"))

    def negative(c):
        return F.when(F.col(c) < 0, F.lit(f"{c}:range"))

    def orphan(c, alias):
        return F.when(F.col(c).isNotNull() & F.col(f"{alias}_found").isNull(), F.lit(f"{c}:relationship"))

    accounts_present = _present(raw["accounts"], "account_id", "parent_account")
    subs_present = _present(raw["subscriptions"], "subscription_id", "parent_subscription")

    def with_parent(df, col, present, alias):
        return df.join(present, F.col(col) == F.col(alias), "left")

    rules = {
        "accounts": (raw["accounts"], [not_null("account_id"), accepted("plan_tier", PLAN_TIERS)]),
        "subscriptions": (
            with_parent(raw["subscriptions"], "account_id", accounts_present, "parent_account"),
            [not_null("subscription_id"), not_null("account_id"), orphan("account_id", "parent_account"),
             negative("mrr_amount"), accepted("billing_frequency", BILLING_FREQUENCIES)]),
        "feature_usage": (
            with_parent(raw["feature_usage"], "subscription_id", subs_present, "parent_subscription"),
            [not_null("usage_id"), not_null("subscription_id"),
             orphan("subscription_id", "parent_subscription")]),
        "support_tickets": (
            with_parent(raw["support_tickets"], "account_id", accounts_present, "parent_account"),
            [not_null("ticket_id"), not_null("account_id"), orphan("account_id", "parent_account"),
             accepted("priority", TICKET_PRIORITIES)]),
        "churn_events": (
            with_parent(raw["churn_events"], "account_id", accounts_present, "parent_account"),
            [not_null("churn_event_id"), not_null("account_id"), orphan("account_id", "parent_account")]),
    }
    out = {}
    for name, (df, checks) in rules.items():
        failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
        out[name] = df.select(*RAW_SCHEMAS[name].fieldNames(), failed.alias("failed_checks"))
    return out


def quarantine(raw: dict[str, DataFrame], destination: str) -> DataFrame:
    """Write each raw table once, split into quarantined rows (with their reason) and clean rows.

    ``<table>/outcome=quarantined`` holds one row per (raw row, failed check)
    with all raw columns and ``reason``; ``<table>/outcome=clean`` holds the
    rows that fail nothing, for staging.  Returns the list of
    (table_name, row_key, reason) as stored.
    """
    spark = next(iter(raw.values())).sparkSession
    base = destination.rstrip("/")
    for name, flagged in row_failures(raw).items():
        columns = RAW_SCHEMAS[name].fieldNames()
        rows = flagged.select(*columns, F.explode_outer("failed_checks").alias("reason"))
        outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
        rows.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome") \
            .parquet(f"{base}/{name}")
    return union_all([
        quarantined_rows(spark, destination, name).select(
            F.lit(name).alias("table_name"), F.col(ROW_KEYS[name]).cast("string").alias("row_key"), "reason")
        for name in RAW_SCHEMAS
    ])


def _outcome(spark: SparkSession, destination: str, name: str, outcome: str, columns) -> DataFrame:
    schema = T.StructType([*RAW_SCHEMAS[name].fields, T.StructField("reason", T.StringType()),
                           T.StructField("outcome", T.StringType())])
    return (spark.read.schema(schema).parquet(f"{destination.rstrip('/')}/{name}")
            .where(F.col("outcome") == outcome).select(*columns))


def quarantined_rows(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """Quarantined rows of one raw table: all raw columns and the failed check."""
    return _outcome(spark, destination, name, "quarantined", [*RAW_SCHEMAS[name].fieldNames(), "reason"])


def clean_rows(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """Rows of one raw table that passed every row-level check, ready for staging."""
    return _outcome(spark, destination, name, "clean", RAW_SCHEMAS[name].fieldNames())


def stage_clean_rows(spark: SparkSession, destination: str, start_month=DEFAULT_START_MONTH,
                     end_month=DEFAULT_END_MONTH) -> RevenueModel:
    """The dataset model over the rows that passed, with its staged tables registered as views ``stg_...``."""
    clean = RawTables(**{name: clean_rows(spark, destination, name) for name in RAW_SCHEMAS})
    model = RevenueModel(clean, start_month, end_month)
    register_views({f"stg_{name}": getattr(model, f"stg_{name}") for name in RAW_SCHEMAS})
    return model


def bad_row_quarantine(spark: SparkSession, location: str, destination: str | None = None) -> DataFrame:
    """Quarantine failing raw rows under ``destination``, stage the others and list the failures with their reasons."""
    destination = destination or fresh_folder(spark, "quarantine")
    failures = quarantine(RevenueModel.load(spark, location).raw.as_dict(), destination)
    stage_clean_rows(spark, destination)
    return failures
