"""Scan the five raw tables by name from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one raw table ``<location>/<name>.parquet`` with its declared columns.

    Columns are selected and cast to the declared schema, so an extract with
    extra columns or a wider physical type still yields the declared shape.
    Casts to the type already stored are removed by the optimizer, and only
    the columns a query uses are read from the files.
    """
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The five raw extracts as lazy DataFrames."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "accounts": self.accounts,
            "subscriptions": self.subscriptions,
            "feature_usage": self.feature_usage,
            "support_tickets": self.support_tickets,
            "churn_events": self.churn_events,
        }


def read_raw(spark: SparkSession, location: str) -> RawTables:
    """Scan the five raw tables stored as Parquet under ``location``."""
    return RawTables(**{name: read_table(spark, location, name) for name in RAW_SCHEMAS})
