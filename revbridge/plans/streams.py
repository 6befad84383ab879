"""Jobs that run the streaming pipelines over delivered raw tables and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revbridge.plans.model import RevenueModel
from revbridge.session import fresh_folder
from revbridge.streaming.sources import table_glob
from revbridge.streaming.ticket_facts import TicketFactsStream
from revbridge.streaming.usage_rollup import UsageRollup


def usage_stream_monthly_rollup(spark: SparkSession, location: str, state_dir: str | None = None,
                                source_path: str | None = None) -> DataFrame:
    """Catch the usage rollup up with every delivered usage file, then return the rollup.

    Reusing ``state_dir`` resumes from the last committed micro-batch.
    """
    rollup = UsageRollup(state_dir or fresh_folder(spark, "usage-rollup"))
    subscriptions = RevenueModel.load(spark, location).stg_subscriptions
    query = rollup.start(spark, source_path or table_glob(location, "feature_usage"), subscriptions)
    query.awaitTermination()
    return rollup.read(spark)


def ticket_stream_facts(spark: SparkSession, location: str, state_dir: str | None = None,
                        source_path: str | None = None) -> DataFrame:
    """Catch the ticket facts up with every delivered ticket file, then return all facts written."""
    stream = TicketFactsStream(state_dir or fresh_folder(spark, "ticket-facts"))
    model = RevenueModel.load(spark, location)
    context = model.ticket_context
    query = stream.start(spark, source_path or table_glob(location, "support_tickets"), context)
    query.awaitTermination()
    return stream.read(spark)
