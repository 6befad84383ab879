"""Tables that are replaced as a whole: readers see the last published version, never a half-written one.

A version is a folder of its own.  Publishing appends one row naming that folder to the table's log, a single file
that appears at once; the latest row counts.  Earlier versions stay readable for queries that have begun.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "number long, version string"


def new_version(location: str) -> str:
    """The folder for a version that is about to be written."""
    return f"{location.rstrip('/')}/versions/{uuid.uuid4().hex}"


def _latest(spark: SparkSession, location: str) -> tuple[int, str] | None:
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{location.rstrip('/')}/published")
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    row = log.orderBy(log.number.desc(), log.version.desc()).first()
    return tuple(row) if row else None


def publish(spark: SparkSession, location: str, version: str) -> None:
    """Make the written folder ``version`` the one that readers see."""
    number = (_latest(spark, location) or (0,))[0] + 1
    name = version.rsplit("/", 1)[1]
    spark.createDataFrame([(number, name)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{location.rstrip('/')}/published")


def published_folder(spark: SparkSession, location: str) -> str | None:
    """The folder of the published version; None before the first one."""
    latest = _latest(spark, location)
    return latest and f"{location.rstrip('/')}/versions/{latest[1]}"


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Table ``name`` of the published version."""
    folder = published_folder(spark, location)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published under {location}")
    return spark.read.parquet(f"{folder}/{name}")
