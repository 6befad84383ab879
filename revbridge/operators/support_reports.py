"""Support service reports over the ticket extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.functions import month_of

MICROS_PER_HOUR = 3_600_000_000.0
HOURS_TOLERANCE = 0.1


def ticket_monthly_service(tickets: DataFrame) -> DataFrame:
    """Per submission month and priority: volumes, resolution, escalation, response, satisfaction."""
    return tickets.groupBy(month_of("submitted_at").alias("submitted_month"), "priority").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(F.col("closed_at").isNotNull()).alias("resolved_count"),
        F.count_if(F.col("escalation_flag")).alias("escalated_count"),
        F.avg("resolution_time_hours").alias("avg_resolution_time_hours"),
        F.avg("first_response_time_minutes").alias("avg_first_response_minutes"),
        F.avg("satisfaction_score").alias("avg_satisfaction_score"),
    )


def ticket_resolution_quantiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reported resolution hours."""
    pct = F.percentile_approx("resolution_time_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        tickets.where(F.col("resolution_time_hours").isNotNull())
        .groupBy(month_of("submitted_at").alias("submitted_month"), "priority")
        .agg(F.count(F.lit(1)).alias("resolved_with_hours"), pct.alias("p"))
        .select(
            "submitted_month", "priority", "resolved_with_hours",
            F.col("p")[0].alias("p50_hours"), F.col("p")[1].alias("p90_hours"), F.col("p")[2].alias("p99_hours"),
        )
    )


def ticket_resolution_mismatch(tickets: DataFrame, tolerance: float = HOURS_TOLERANCE) -> DataFrame:
    """Closed tickets whose reported hours disagree with their timestamps, or close before opening."""
    computed = F.expr("timestampdiff(MICROSECOND, submitted_at, closed_at)") / F.lit(MICROS_PER_HOUR)
    issue = (
        F.when(F.col("closed_at") < F.col("submitted_at"), F.lit("closed_before_submitted"))
        .when(F.col("resolution_time_hours").isNull(), F.lit("missing_hours"))
        .when(F.abs(F.col("resolution_time_hours") - F.col("computed_hours")) > tolerance, F.lit("hours_differ"))
    )
    return (
        tickets.where(F.col("closed_at").isNotNull())
        .select("ticket_id", "submitted_at", "closed_at", "resolution_time_hours",
                computed.alias("computed_hours"))
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
    )
