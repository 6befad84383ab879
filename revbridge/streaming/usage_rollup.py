"""Account-month usage rollup maintained from the usage stream, late rows included.

Each micro-batch is reduced to partial sums per (account, month, feature) and
stored under the batch's id, partitioned by month.  A replayed batch
overwrites its own partials, so every row counts exactly once across stops
and restarts.  The months a batch touched (late rows reach old months) are
then recomputed from all stored partials of those months and replace only
those months of the rollup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revbridge.functions import month_of
from revbridge.operators.accounts import USAGE_MONTHLY_COLUMNS
from revbridge.session import fresh_folder
from revbridge.streaming.sources import read_stream


def usage_partials(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Usage summed per account, month and feature (pre-aggregated per subscription first)."""
    per_sub = usage.groupBy("subscription_id", month_of("usage_date").alias("month_date"), "feature_name").agg(
        F.sum("usage_count").alias("usage_events"),
        F.sum("usage_duration_secs").alias("duration_secs"),
        F.sum("error_count").alias("errors"),
        F.sum(F.when(F.col("is_beta_feature"), F.col("usage_count")).otherwise(F.lit(0))).alias("beta_events"),
    )
    owners = subscriptions.select("subscription_id", "account_id")
    return per_sub.join(owners, "subscription_id").groupBy("account_id", "month_date", "feature_name").agg(
        F.sum("usage_events").alias("usage_events"),
        F.sum("duration_secs").alias("duration_secs"),
        F.sum("errors").alias("errors"),
        F.sum("beta_events").alias("beta_events"),
    )


def rollup_from_partials(partials: DataFrame) -> DataFrame:
    """Combine stored partials into the account-month rollup."""
    return partials.groupBy("account_id", "month_date").agg(
        F.count_distinct("feature_name").alias("distinct_features_used"),
        F.sum("usage_events").cast(T.LongType()).alias("total_usage_events"),
        F.sum("duration_secs").cast(T.LongType()).alias("total_usage_duration_secs"),
        F.sum("errors").cast(T.LongType()).alias("total_errors"),
        F.sum("beta_events").cast(T.LongType()).alias("beta_usage_events"),
    )


def _month_filter(months: list) -> F.Column:
    known = [m for m in months if m is not None]
    cond = F.col("month_date").isin(known) if known else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col("month_date").isNull()
    return cond


class UsageRollup:
    """Folders of one rollup: stored partials, the rollup table and the stream checkpoint."""

    def __init__(self, state_dir: str):
        base = state_dir.rstrip("/")
        self.partials_path = f"{base}/partials"
        self.rollup_path = f"{base}/rollup"
        self.checkpoint_path = f"{base}/checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int, subscriptions: DataFrame) -> None:
        """Store one micro-batch's partials and refresh the months it touched."""
        spark = batch.sparkSession
        partials = usage_partials(batch, subscriptions).withColumn("batch_id", F.lit(batch_id).cast(T.LongType()))
        (partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_date", "batch_id").parquet(self.partials_path))
        # With a declared schema, a batch of which nothing was stored reads as empty.
        stored = spark.read.schema(partials.schema).parquet(self.partials_path)
        # One value per month a batch touched: bounded by the span of usage dates.
        touched = [r.month_date for r in stored.where(F.col("batch_id") == batch_id)
                   .select("month_date").distinct().collect()]
        if not touched:
            return
        refreshed = rollup_from_partials(stored.where(_month_filter(touched)))
        (refreshed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_date").parquet(self.rollup_path))

    def compact(self, spark: SparkSession) -> None:
        """Merge the stored partials, all but the newest batch's, into one set per (account, month, feature).

        The newest batch may not be committed yet; a restart then replays it, and
        it must find its own partials to overwrite.  Run it while the stream is stopped.  The merged partials are staged in
        a fresh folder and then replace the stored ones under a batch id below
        every real one, so later batches keep their own ids and a replayed
        batch still overwrites only its own partials.
        """
        stored = spark.read.parquet(self.partials_path)
        newest = stored.agg(F.max("batch_id")).first()[0]
        last = stored.where(F.col("batch_id") == newest)
        merged = stored.where(F.col("batch_id") < newest).groupBy("account_id", "month_date", "feature_name").agg(
            F.sum("usage_events").alias("usage_events"),
            F.sum("duration_secs").alias("duration_secs"),
            F.sum("errors").alias("errors"),
            F.sum("beta_events").alias("beta_events"),
        ).withColumn("batch_id", F.lit(-1).cast(T.LongType())).unionByName(last.withColumn("batch_id", F.col("batch_id").cast(T.LongType())))
        staged = fresh_folder(spark, "usage-partials-compacted")
        merged.write.mode("overwrite").partitionBy("month_date", "batch_id").parquet(staged)
        (spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("month_date", "batch_id").parquet(self.partials_path))

    def start(self, spark: SparkSession, source_path: str, subscriptions: DataFrame,
              available_now: bool = True, max_files_per_trigger: int | None = None,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops once all delivered files are processed."""
        stream = read_stream(spark, source_path, "feature_usage", max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(
            lambda df, bid: self.apply_batch(df, bid, subscriptions)
        ).option("checkpointLocation", self.checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute")
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The rollup table as stored, in its declared column order."""
        return spark.read.parquet(self.rollup_path).select(*USAGE_MONTHLY_COLUMNS)
