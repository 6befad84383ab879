"""Spark session defaults and the shared work folder.

Jobs that store intermediate tables, streaming checkpoints or state write them
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be shared by all executors.  Only a local session may fall back to a
fresh private folder, as unit tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the library relies on: adaptive execution (coalescing,
# skew-join splitting, runtime broadcast of small join sides), UTC session time
# so that zone-less timestamps are never shifted, and ANSI casts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "revbridge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    private folder is created and registered; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="revbridge-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def pin_table(df, label: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later reads use the stored rows (with their statistics) instead of
    recomputing the lineage, and the stored copy survives executor loss.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def sizing_conf(input_bytes: int, cores: int, target_partition_bytes: int = 128 * 1024 ** 2) -> dict[str, str]:
    """Settings sized to the data: scan splits and shuffle partitions of about ``target_partition_bytes``.

    The shuffle partition count is the input size divided by the target, but
    at least two waves of the cores; adaptive execution then merges
    partitions that turn out small and splits skewed ones.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
