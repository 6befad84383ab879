"""Support ticket facts appended continuously from the ticket stream.

A stream-static left join adds the account context; the Parquet file sink
commits each micro-batch's files in its log, so every ticket is written
exactly once across stops and restarts and readers see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revbridge.operators.accounts import TICKET_FACT_COLUMNS, support_ticket_facts
from revbridge.operators.staging import stage_support_tickets
from revbridge.streaming.sources import read_stream


class TicketFactsStream:
    """Folders of one ticket-facts stream: the output table and its checkpoint."""

    def __init__(self, state_dir: str):
        base = state_dir.rstrip("/")
        self.output_path = f"{base}/facts"
        self.checkpoint_path = f"{base}/checkpoint"

    def start(self, spark: SparkSession, source_path: str, context: DataFrame, available_now: bool = True,
              max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
        """Start appending facts; ``context`` is the static account context (industry, current plan)."""
        tickets = stage_support_tickets(read_stream(spark, source_path, "support_tickets", max_files_per_trigger))
        facts = support_ticket_facts(tickets, context)
        writer = (facts.writeStream.format("parquet").outputMode("append")
                  .option("path", self.output_path).option("checkpointLocation", self.checkpoint_path))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute")
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """Committed facts, in the declared column order."""
        return spark.read.parquet(self.output_path).select(*TICKET_FACT_COLUMNS)
