"""The project's declared data checks, as jobs over the raw tables.

``dq_*`` jobs report the violations of one kind of check across every place
the project declares it.  :func:`quality_report` runs all 55 declared checks
and reduces each to a violation count and a status; only that small report
reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import union_all
from revbridge.operators import quality as q
from revbridge.operators import revenue as rev
from revbridge.plans.model import RevenueModel
from revbridge.schemas import MONEY_SUM, ROW_KEYS
from revbridge.session import pin_table
from revbridge.settings import (
    BILLING_FREQUENCIES,
    MOVEMENT_TYPES,
    PLAN_TIERS,
    TICKET_PRIORITIES,
    check_window,
)


# Keys declared unique: (dataset, column) on the raw and staged extracts.
UNIQUE_KEYS = (
    ("accounts", "account_id"),
    ("subscriptions", "subscription_id"),
    ("feature_usage", "usage_id"),
    ("support_tickets", "ticket_id"),
    ("churn_events", "churn_event_id"),
    ("stg_feature_usage", "usage_pk"),
)

# Columns declared not null on the raw extracts: (table, column).
NOT_NULL_COLUMNS = (
    ("accounts", "account_id"),
    ("subscriptions", "subscription_id"),
    ("subscriptions", "account_id"),
    ("feature_usage", "usage_id"),
    ("feature_usage", "subscription_id"),
    ("support_tickets", "ticket_id"),
    ("support_tickets", "account_id"),
    ("churn_events", "churn_event_id"),
    ("churn_events", "account_id"),
)

# Foreign keys: (child table, column, parent table, column).
RELATIONSHIPS = (
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("feature_usage", "subscription_id", "subscriptions", "subscription_id"),
    ("support_tickets", "account_id", "accounts", "account_id"),
    ("churn_events", "account_id", "accounts", "account_id"),
)

# Enumerated columns: (table, column, accepted values).
ACCEPTED_VALUES = (
    ("accounts", "plan_tier", PLAN_TIERS),
    ("subscriptions", "billing_frequency", BILLING_FREQUENCIES),
    ("support_tickets", "priority", TICKET_PRIORITIES),
)


def duplicate_keys(model: RevenueModel) -> DataFrame:
    """Key values held by more than one row, for every declared unique key."""
    sources = dict(model.raw.as_dict(), stg_feature_usage=model.stg_feature_usage)
    return union_all(
        q.unique(sources[ds], col).select(
            F.lit(ds).alias("dataset_name"), F.lit(col).alias("column_name"),
            F.col("key_value").cast("string").alias("key_value"), "occurrences",
        )
        for ds, col in UNIQUE_KEYS
    )


def null_keys(model: RevenueModel) -> DataFrame:
    """Rows whose required column is NULL, keyed by the row's first column."""
    tables = model.raw.as_dict()
    return union_all(
        q.not_null(tables[t], col).select(
            F.lit(t).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(ROW_KEYS[t]).cast("string").alias("row_key"),
        )
        for t, col in NOT_NULL_COLUMNS
    )


def orphan_rows(model: RevenueModel) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    tables = model.raw.as_dict()
    return union_all(
        q.relationships(tables[child], col, tables[parent], field).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            F.col(ROW_KEYS[child]).cast("string").alias("row_key"),
            F.col(col).cast("string").alias("missing_value"),
        )
        for child, col, parent, field in RELATIONSHIPS
    )


def unaccepted_values(model: RevenueModel) -> DataFrame:
    """Values outside each enumerated column's accepted list, with counts."""
    tables = model.raw.as_dict()
    return union_all(
        q.accepted_values(tables[t], col, values).select(
            F.lit(t).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("bad_value").cast("string").alias("bad_value"), "occurrences",
        )
        for t, col, values in ACCEPTED_VALUES
    )


def negative_amounts(model: RevenueModel) -> DataFrame:
    """Amounts below zero in subscription MRR, account-month MRR and the bridge."""
    checked = (
        ("subscriptions", "mrr_amount", model.raw.subscriptions, F.col("subscription_id")),
        ("account_monthly_mrr", "mrr", model.account_monthly_mrr, F.col("account_id")),
        ("mrr_waterfall_monthly", "beginning_mrr", model.mrr_waterfall_monthly,
         F.date_format("month_date", "yyyy-MM-dd")),
        ("mrr_waterfall_monthly", "ending_mrr", model.mrr_waterfall_monthly,
         F.date_format("month_date", "yyyy-MM-dd")),
    )
    return union_all(
        q.accepted_range(df, col, 0).select(
            F.lit(ds).alias("dataset_name"), F.lit(col).alias("column_name"),
            key.cast("string").alias("row_key"), F.col(col).cast(MONEY_SUM).alias("bad_value"),
        )
        for ds, col, df, key in checked
    )


def repeated_account_months(model: RevenueModel) -> DataFrame:
    """(account_id, month_date) pairs held by more than one row of the account-month datasets."""
    checked = (
        ("account_monthly_mrr", model.account_monthly_mrr),
        ("mrr_waterfall_detail", model.mrr_waterfall_detail),
    )
    return union_all(
        q.unique_combination(df, ["account_id", "month_date"]).select(
            F.lit(ds).alias("dataset_name"), "account_id", "month_date", "occurrences",
        )
        for ds, df in checked
    )


# Jobs over a folder of raw tables, for the default window.

def dq_unique(spark: SparkSession, location: str) -> DataFrame:
    """Key values held by more than one row, for every declared unique key."""
    return duplicate_keys(RevenueModel.load(spark, location))


def dq_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose required column is NULL, for every declared not-null column."""
    return null_keys(RevenueModel.load(spark, location))


def dq_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    return orphan_rows(RevenueModel.load(spark, location))


def dq_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Values outside each enumerated column's accepted list, with counts."""
    return unaccepted_values(RevenueModel.load(spark, location))


def dq_accepted_range(spark: SparkSession, location: str) -> DataFrame:
    """Negative amounts in subscription MRR, account-month MRR and the bridge."""
    return negative_amounts(RevenueModel.load(spark, location))


def dq_unique_combination(spark: SparkSession, location: str) -> DataFrame:
    """(account_id, month_date) pairs repeated in the account-month datasets."""
    return repeated_account_months(RevenueModel.load(spark, location))


def dq_delta_arithmetic(spark: SparkSession, location: str) -> DataFrame:
    """Detail rows where prior MRR plus delta misses current MRR by more than 0.01."""
    return q.delta_arithmetic(RevenueModel.load(spark, location).mrr_waterfall_detail)


def dq_waterfall_reconciles(spark: SparkSession, location: str) -> DataFrame:
    """Months where beginning plus net new MRR misses ending MRR by more than 0.01."""
    return q.waterfall_reconciles(RevenueModel.load(spark, location).mrr_waterfall_monthly)


def dq_month_chain(spark: SparkSession, location: str) -> DataFrame:
    """Months whose ending MRR differs from the next month's beginning MRR."""
    return q.month_chain(RevenueModel.load(spark, location).mrr_waterfall_monthly)


# The 55 declared checks.

@dataclass(frozen=True)
class Check:
    """One declared check: where it applies, what kind, and how severe a failure is."""

    dataset: str
    column: str
    kind: str
    severity: str = "error"
    argument: object = None


def _c(dataset, column, kind, argument=None, severity="error") -> Check:
    return Check(dataset, column, kind, severity, argument)


DECLARED_CHECKS: tuple[Check, ...] = (
    _c("raw_accounts", "account_id", "unique"),
    _c("raw_accounts", "account_id", "not_null"),
    _c("raw_subscriptions", "subscription_id", "unique"),
    _c("raw_subscriptions", "subscription_id", "not_null"),
    _c("raw_subscriptions", "account_id", "not_null"),
    _c("raw_feature_usage", "usage_id", "not_null"),
    _c("raw_feature_usage", "usage_id", "unique", severity="warn"),
    _c("raw_support_tickets", "ticket_id", "unique"),
    _c("raw_support_tickets", "ticket_id", "not_null"),
    _c("raw_churn_events", "churn_event_id", "unique"),
    _c("raw_churn_events", "churn_event_id", "not_null"),
    _c("stg_accounts", "account_id", "unique"),
    _c("stg_accounts", "account_id", "not_null"),
    _c("stg_accounts", "signup_plan_tier", "accepted_values", PLAN_TIERS),
    _c("stg_subscriptions", "subscription_id", "unique"),
    _c("stg_subscriptions", "subscription_id", "not_null"),
    _c("stg_subscriptions", "account_id", "not_null"),
    _c("stg_subscriptions", "account_id", "relationships", ("stg_accounts", "account_id")),
    _c("stg_subscriptions", "mrr_amount", "accepted_range", 0),
    _c("stg_subscriptions", "billing_frequency", "accepted_values", BILLING_FREQUENCIES),
    _c("stg_feature_usage", "usage_pk", "unique"),
    _c("stg_feature_usage", "usage_pk", "not_null"),
    _c("stg_feature_usage", "usage_id", "not_null"),
    _c("stg_feature_usage", "subscription_id", "not_null"),
    _c("stg_feature_usage", "subscription_id", "relationships", ("stg_subscriptions", "subscription_id")),
    _c("stg_support_tickets", "ticket_id", "unique"),
    _c("stg_support_tickets", "ticket_id", "not_null"),
    _c("stg_support_tickets", "account_id", "not_null"),
    _c("stg_support_tickets", "account_id", "relationships", ("stg_accounts", "account_id")),
    _c("stg_support_tickets", "priority", "accepted_values", TICKET_PRIORITIES),
    _c("stg_churn_events", "churn_event_id", "unique"),
    _c("stg_churn_events", "churn_event_id", "not_null"),
    _c("stg_churn_events", "account_id", "not_null"),
    _c("stg_churn_events", "account_id", "relationships", ("stg_accounts", "account_id")),
    _c("int_month_spine", "month_date", "unique"),
    _c("int_month_spine", "month_date", "not_null"),
    _c("int_account_monthly_mrr", "account_id,month_date", "unique_combination"),
    _c("int_account_monthly_mrr", "account_id", "not_null"),
    _c("int_account_monthly_mrr", "month_date", "not_null"),
    _c("int_account_monthly_mrr", "mrr", "accepted_range", 0),
    _c("int_account_mrr_changes", "movement_type", "accepted_values", MOVEMENT_TYPES),
    _c("int_account_mrr_changes", "account_id", "not_null"),
    _c("dim_accounts", "account_id", "unique"),
    _c("dim_accounts", "account_id", "not_null"),
    _c("fct_mrr_waterfall", "account_id,month_date", "unique_combination"),
    _c("fct_mrr_waterfall", "account_id", "not_null"),
    _c("fct_mrr_waterfall", "account_id", "relationships", ("dim_accounts", "account_id")),
    _c("fct_mrr_waterfall", "movement_type", "accepted_values", MOVEMENT_TYPES),
    _c("fct_mrr_waterfall_monthly", "month_date", "unique"),
    _c("fct_mrr_waterfall_monthly", "month_date", "not_null"),
    _c("fct_mrr_waterfall_monthly", "beginning_mrr", "accepted_range", 0),
    _c("fct_mrr_waterfall_monthly", "ending_mrr", "accepted_range", 0),
    _c("fct_mrr_waterfall", "prior_mrr,mrr_delta,current_mrr", "delta_arithmetic"),
    _c("fct_mrr_waterfall_monthly", "beginning_mrr,net_new_mrr,ending_mrr", "waterfall_reconciles"),
    _c("fct_mrr_waterfall_monthly", "ending_mrr", "month_chain"),
)


def checked_datasets(model: RevenueModel, marts: dict[str, DataFrame] | None = None, pin: bool = False,
                     intermediates: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every dataset a declared check reads.

    Stored marts and already computed intermediates may stand in for
    computed ones.  With ``pin`` the derived datasets are computed once,
    each from the previous one, and stored in the shared folder, so the 55
    checks read stored rows instead of each recomputing the waterfall.
    """
    raw = model.raw.as_dict()
    datasets = {f"raw_{name}": df for name, df in raw.items()}
    datasets.update(
        stg_accounts=model.stg_accounts,
        stg_subscriptions=model.stg_subscriptions,
        stg_feature_usage=model.stg_feature_usage,
        stg_support_tickets=model.stg_support_tickets,
        stg_churn_events=model.stg_churn_events,
        int_month_spine=model.month_spine,
    )

    def keep(df, label):
        return pin_table(df, label) if pin else df

    if intermediates is None:
        monthly_mrr = keep(model.account_monthly_mrr, "checked-account-monthly")
        intermediates = {
            "int_account_monthly_mrr": monthly_mrr,
            "int_account_mrr_changes": keep(rev.account_mrr_changes(monthly_mrr), "checked-changes"),
        }
    datasets.update(intermediates)
    changes = intermediates["int_account_mrr_changes"]
    if marts is None:
        marts = {
            "dim_accounts": keep(model.dim_accounts, "checked-dim"),
            "fct_mrr_waterfall": keep(rev.mrr_waterfall_detail(
                changes, model.stg_accounts, model.stg_churn_events, model.start_month, model.end_month),
                "checked-detail"),
            "fct_mrr_waterfall_monthly": keep(rev.mrr_waterfall_monthly(
                rev.with_listing_weight(changes), weight="weight"), "checked-monthly"),
        }
    datasets.update(marts)
    return datasets


def violations(check: Check, datasets: dict[str, DataFrame]) -> DataFrame:
    """The violating rows of one declared check."""
    df = datasets[check.dataset]
    if check.kind == "unique":
        return q.unique(df, check.column)
    if check.kind == "not_null":
        return q.not_null(df.select(check.column), check.column)
    if check.kind == "accepted_values":
        return q.accepted_values(df, check.column, check.argument)
    if check.kind == "accepted_range":
        return q.accepted_range(df.select(check.column), check.column, check.argument)
    if check.kind == "relationships":
        parent, field = check.argument
        return q.relationships(df.select(check.column), check.column, datasets[parent], field)
    if check.kind == "unique_combination":
        return q.unique_combination(df, check.column.split(","))
    if check.kind == "delta_arithmetic":
        return q.delta_arithmetic(df)
    if check.kind == "waterfall_reconciles":
        return q.waterfall_reconciles(df)
    if check.kind == "month_chain":
        return q.month_chain(df)
    raise ValueError(f"unknown check kind {check.kind}")


REPORT_SCHEMA = T.StructType([
    T.StructField("check_id", T.IntegerType(), False),
    T.StructField("dataset_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("severity", T.StringType(), False),
    T.StructField("violations", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
])


ROW_LEVEL = {
    "not_null": lambda c, arg: F.col(c).isNull(),
    "accepted_range": lambda c, arg: F.col(c) < F.lit(arg),
}


def violation_counts(datasets: dict[str, DataFrame], checks) -> DataFrame:
    """(check_id, violations) for every check.

    Row-level checks of one dataset share a single aggregate (one scan); the
    others each run as their own aggregate.  All branches form one plan, so
    they run as one Spark job.
    """
    by_dataset: dict[str, list] = {}
    branches = []
    for i, check in enumerate(checks, start=1):
        if check.kind in ROW_LEVEL:
            by_dataset.setdefault(check.dataset, []).append((i, check))
        else:
            branches.append(
                violations(check, datasets).agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(i).alias("check_id"), "violations"))
    for dataset, items in by_dataset.items():
        counts = datasets[dataset].agg(*[
            F.count_if(ROW_LEVEL[c.kind](c.column, c.argument)).alias(f"c{i}") for i, c in items])
        pairs = F.explode(F.array(*[
            F.struct(F.lit(i).alias("check_id"), F.col(f"c{i}").alias("violations")) for i, _ in items]))
        branches.append(counts.select(pairs.alias("p")).select("p.check_id", "p.violations"))
    return union_all(branches)


def quality_report(datasets: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One row per check: its violation count and pass, warn or error.

    The violation counts of all checks are computed in one job; only the
    55-row report reaches the Spark driver.
    """
    counts = violation_counts(datasets, checks)
    spark = next(iter(datasets.values())).sparkSession
    meta = spark.createDataFrame(
        [(i, c.dataset, c.column, c.kind, c.severity) for i, c in enumerate(checks, start=1)],
        "check_id int, dataset_name string, column_name string, check_name string, severity string",
    )
    status = F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return (
        F.broadcast(meta).join(counts, "check_id")
        .select("check_id", "dataset_name", "column_name", "check_name", "severity",
                F.col("violations").cast(T.LongType()), status.alias("status"))
        .orderBy("check_id")
    )


def quality_test_run(spark: SparkSession, location: str, start_month=None, end_month=None) -> DataFrame:
    """Run the 55 declared checks over datasets computed from the raw tables.

    All checks form one plan, in which Spark computes each shared derived
    dataset once and reuses its shuffle output across the checks.
    """
    model = RevenueModel.load(spark, location) if start_month is None else RevenueModel.load(
        spark, location, *check_window(start_month, end_month))
    return quality_report(checked_datasets(model, pin=True))
