"""Streaming file sources for the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revbridge.schemas import RAW_SCHEMAS


def table_glob(location: str, name: str) -> str:
    """A path pattern matching table ``name`` stored as one Parquet file or a folder of files."""
    return f"{location.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read delivered Parquet files of raw table ``name`` as a stream, oldest file first.

    Each file is taken exactly once; the query's checkpoint records which
    files each micro-batch covered, so a restart resumes after the last
    committed batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
