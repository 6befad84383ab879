"""Storing intermediate tables between the jobs of one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revbridge.session import pin_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The stored copy survives lost executors and later jobs don't compute it again. The shuffle files of
    the write are removed when it ends, so that an operator of several jobs needs the disk of its largest
    one, not of their sum.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return pin_table(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
