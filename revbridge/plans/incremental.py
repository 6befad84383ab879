"""Incremental maintenance of stored marts.

* :func:`refresh_detail_months` recomputes the waterfall detail from a refresh month on and replaces only those
  month partitions of the stored table.  Accounts that appeared since are added to earlier months as extra files.
* :func:`upsert_dimension` recomputes only accounts whose inputs changed, detected by comparing per-account
  fingerprints of the four input tables with the ones stored at the last build.  The dimension lies in hash
  buckets; those that hold such accounts are written anew beside the old ones and then published together.

New content is always staged in a fresh folder, so no job reads and overwrites the same files.  A failed refresh
can be run again, and a failed upsert leaves the published dimension as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import union_all
from revbridge.operators import accounts as acct
from revbridge.operators import revenue as rev
from revbridge.plans.model import RevenueModel
from revbridge.schemas import RAW_SCHEMAS
from revbridge.session import fresh_folder, pin_table
from revbridge.settings import as_date
from revbridge.sources.marts import mart_path, read_mart, write_mart
from revbridge.sources.versions import new_version, publish, read_published

DETAIL = "fct_mrr_waterfall"


def refresh_detail_months(model: RevenueModel, destination: str, refresh_month) -> None:
    """Replace stored detail months from ``refresh_month`` on with rows from the current tables.

    Prior MRR and the earlier-MRR flag of the refreshed months come from the
    current tables, not from stored rows, because the movements are
    recomputed over the whole window; only months from ``refresh_month`` on
    are written.  Accounts that an earlier month lacks are appended to it; its
    files stay as they are.  Appending comes first and adds only what is
    missing, so a run that stopped in between can be repeated.  The stored keys
    are merged, because a broadcast would send every account-month to the driver.
    """
    spark = model.spark
    refresh = as_date(refresh_month)
    if not (model.start_month <= refresh <= model.end_month) or refresh.day != 1:
        raise ValueError(f"refresh month {refresh} is not a month of the window")
    earlier = F.col("month_date") < F.lit(refresh)
    keys = ["account_id", "month_date"]
    present = read_mart(spark, destination, DETAIL, keys).where(earlier).distinct()
    fresh = model.mrr_waterfall_detail
    missing = fresh.where(earlier).join(present.hint("merge"), keys, "left_anti")

    folder, target = fresh_folder(spark, "detail-refresh"), mart_path(destination, DETAIL)
    changes = fresh.where(~earlier).unionByName(missing).select(*rev.DETAIL_COLUMNS)
    changes.repartitionByRange("month_date", "account_id").write.partitionBy("month_date").parquet(folder)
    staged = spark.read.parquet(folder)
    staged.where(earlier).write.mode("append").partitionBy("month_date").parquet(target)
    (staged.where(~earlier).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_date").parquet(target))


def build_detail(model: RevenueModel, destination: str) -> int:
    """Store the full waterfall detail, partitioned by month."""
    return write_mart(model.mrr_waterfall_detail, destination, DETAIL)


def incremental_month_refresh(model: RevenueModel, destination: str, refresh_month) -> DataFrame:
    """Refresh the stored detail in place and return it as stored."""
    refresh_detail_months(model, destination, refresh_month)
    return read_mart(model.spark, destination, DETAIL, rev.DETAIL_COLUMNS)


# Dimension upsert.

DIM = "dim_accounts"
FINGERPRINTS = "fingerprints"
BUCKETS = "buckets"
ACCOUNTS_PER_BUCKET = 100_000

FINGERPRINT_SOURCES = ("accounts", "subscriptions", "churn_events", "support_tickets")


def account_bucket(buckets: int, column: str = "account_id"):
    """Stable hash bucket of an account id, from 0 up to ``buckets``."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast(T.IntegerType())


def account_fingerprints(raw: dict[str, DataFrame]) -> DataFrame:
    """Per account id, the row count and an order-free hash sum of its rows in each input.

    Any added, removed or changed row of an account changes its fingerprint;
    since a hash passes over NULLs, each column's is-null flag is hashed too.
    The sums are decimals, so they cannot overflow.
    """
    parts = []
    for name in FINGERPRINT_SOURCES:
        cols = RAW_SCHEMAS[name].fieldNames()
        parts.append(
            raw[name].where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.xxhash64(*cols, *(F.col(c).isNull() for c in cols)).cast(T.DecimalType(38, 0))).alias("hash_sum"))
            .select("account_id", F.struct(F.lit(name).alias("source"), "rows", "hash_sum").alias("part"))
        )
    union = union_all(parts)
    return union.groupBy("account_id").agg(F.sort_array(F.collect_list("part")).alias("fingerprint"))


def _dimension_for(model: RevenueModel, ids: DataFrame | None) -> DataFrame:
    """The dimension computed from the inputs, restricted to ``ids`` when given."""
    def only(df):
        return df if ids is None else df.join(ids, "account_id", "left_semi")
    return acct.dim_accounts(only(model.stg_accounts), only(model.stg_subscriptions),
                             only(model.stg_churn_events), only(model.stg_support_tickets))


def _bucket_folders(spark: SparkSession, destination: str) -> dict[int, str]:
    """The folder that holds each bucket of the published dimension."""
    return dict(map(tuple, read_published(spark, destination, BUCKETS).select("bucket", "folder").collect()))


def _publish_buckets(rows: DataFrame, destination: str, folders: dict[int, str], touched, version: str) -> None:
    """Write ``rows``, all those of the ``touched`` buckets, and publish them with the buckets that stay."""
    spark = rows.sparkSession
    buckets = len(folders)
    # Sorted by bucket rather than in a folder for each, so that a version whose buckets are all empty can be read.
    (rows.select(*acct.DIM_COLUMNS).withColumn("bucket", account_bucket(buckets)).repartition("bucket")
     .sortWithinPartitions("bucket").write.parquet(f"{version}/{DIM}"))
    folders = folders | dict.fromkeys(touched, version)
    spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{version}/{BUCKETS}")
    publish(spark, destination, version)


def build_dimension(model: RevenueModel, destination: str, buckets: int | None = None) -> None:
    """Publish the full dimension and the input fingerprints it reflects.

    The number of buckets follows the number of accounts unless given.  It is stored with the table, and upserts
    keep to it; build the dimension again once it has outgrown them.
    """
    version = new_version(destination)
    account_fingerprints(model.raw.as_dict()).write.parquet(f"{version}/{FINGERPRINTS}")
    buckets = buckets or -(-model.account_ids.count() // ACCOUNTS_PER_BUCKET) or 1
    _publish_buckets(_dimension_for(model, None), destination, dict.fromkeys(range(buckets), version), range(buckets), version)


def _read_buckets(spark: SparkSession, folders: dict[int, str], chosen) -> DataFrame:
    """The stored dimension rows of the ``chosen`` buckets."""
    wanted: dict[str, list[int]] = {}
    for bucket in chosen:
        wanted.setdefault(folders[bucket], []).append(bucket)
    parts = [spark.read.parquet(f"{folder}/{DIM}").where(F.col("bucket").isin(own)).select(*acct.DIM_COLUMNS)
             for folder, own in sorted(wanted.items())]
    return union_all(parts)


def read_dimension(spark: SparkSession, destination: str) -> DataFrame:
    """The published dimension in its declared column order."""
    folders = _bucket_folders(spark, destination)
    return _read_buckets(spark, folders, folders)


def upsert_dimension(model: RevenueModel, destination: str) -> DataFrame:
    """Merge into the stored dimension only accounts whose inputs changed; drop vanished accounts.

    Returns the ids that were recomputed or deleted.
    """
    spark = model.spark
    folders, version = _bucket_folders(spark, destination), new_version(destination)
    # Current fingerprints are stored once: compared now, and kept as the new version's state.
    account_fingerprints(model.raw.as_dict()).write.parquet(f"{version}/{FINGERPRINTS}")
    current = spark.read.parquet(f"{version}/{FINGERPRINTS}").select("account_id", F.col("fingerprint").alias("now"))
    previous = read_published(spark, destination, FINGERPRINTS).select("account_id", F.col("fingerprint").alias("was"))
    changed = current.join(previous, "account_id", "full_outer").where(~F.col("now").eqNullSafe(F.col("was"))).select("account_id")
    vanished = read_dimension(spark, destination).select("account_id").join(model.account_ids, "account_id", "left_anti")
    ids = pin_table(changed.unionByName(vanished).distinct(), "dim-changed")
    touched = [row.bucket for row in ids.select(account_bucket(len(folders)).alias("bucket")).distinct().collect()]
    if touched:
        kept = _read_buckets(spark, folders, touched).join(ids, "account_id", "left_anti")
        recomputed = _dimension_for(model, ids.join(model.account_ids, "account_id", "left_semi"))
        _publish_buckets(kept.unionByName(recomputed), destination, folders, touched, version)
    return ids


def dim_accounts_upsert(model: RevenueModel, destination: str) -> DataFrame:
    """Upsert the stored dimension and return it as stored."""
    upsert_dimension(model, destination)
    return read_dimension(model.spark, destination)
