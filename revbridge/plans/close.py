"""Month-end close: the revenue bridge that is published only if it reconciles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from revbridge.operators import corrections
from revbridge.operators import quality as q
from revbridge.operators import revenue as rev
from revbridge.plans.model import RevenueModel
from revbridge.plans.reports import window_bounds
from revbridge.session import fresh_folder, pin_table
from revbridge.settings import check_window, window_month_count
from revbridge.sources import RawTables, read_raw
from revbridge.sources.versions import new_version, publish, read_published

BRIDGE, SET_ASIDE = "mrr_bridge", "subscriptions_set_aside"

# Default run date of a close: the last day of the extracts' activity.
DEFAULT_RUN_DATE = dt.date(2025, 1, 31)

# Faults of a bridge, each as the rows that show it.  Amounts must agree to the cent.
BRIDGE_CHECKS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "month_date:not_null": lambda bridge: q.not_null(bridge, "month_date"),
    "month_date:unique": lambda bridge: q.unique(bridge, "month_date"),
    "beginning_mrr:accepted_range": lambda bridge: q.accepted_range(bridge, "beginning_mrr"),
    "ending_mrr:accepted_range": lambda bridge: q.accepted_range(bridge, "ending_mrr"),
    "waterfall_reconciles": lambda bridge: q.waterfall_reconciles(bridge, "0.00"),
    "month_chain": lambda bridge: q.month_chain(bridge, "0.00"),
}


class CloseRejectedError(RuntimeError):
    """The close stopped before publishing; what was published before still stands."""


def closing_window(accounts: DataFrame, run_date) -> tuple[dt.date, dt.date]:
    """First signup month to the last full month before ``run_date``, read from the data."""
    bounds = window_bounds(accounts, run_date).first()
    if bounds.start_month is None or bounds.start_month > bounds.end_month:
        raise CloseRejectedError(f"no reporting window: {bounds.start_month} to {bounds.end_month}")
    return check_window(bounds.start_month, bounds.end_month)


def close_month(raw: RawTables, destination: str, run_date=DEFAULT_RUN_DATE, checks=None) -> DataFrame:
    """Clean the subscriptions, rebuild the bridge, check it and publish it under ``destination``.

    The new version is written to a folder of its own: the bridge and, beside it, the subscription rows set
    aside with their reasons.  ``checks`` (default :data:`BRIDGE_CHECKS`) then judge the bridge as stored.  If any
    finds a fault, or the window isn't valid, :class:`CloseRejectedError` is raised and readers keep seeing the
    version published before.  A rerun publishes a new whole version; it never adds to an old one.

    Each account counts once, however often it is listed.  Returns the published bridge in month order.
    """
    spark = raw.accounts.sparkSession
    start, end = closing_window(raw.accounts, run_date)
    judged = pin_table(corrections.judge_copies(raw.subscriptions), "close-subscriptions")
    version = new_version(destination)
    corrections.set_aside(judged).write.parquet(f"{version}/{SET_ASIDE}")

    model = RevenueModel(replace(raw, subscriptions=corrections.usable(judged)), start, end)
    rev.mrr_waterfall_monthly(model.account_months).coalesce(1).write.parquet(f"{version}/{BRIDGE}")
    bridge = spark.read.parquet(f"{version}/{BRIDGE}")
    faults = {name: find(bridge).count() for name, find in (checks or BRIDGE_CHECKS).items()}
    missing = window_month_count(start, end) - bridge.select("month_date").distinct().count()
    found = {name: n for name, n in (faults | {"missing_months": missing}).items() if n}
    if found:
        raise CloseRejectedError(f"the new bridge in {version} has faults and is not published: {found}")
    publish(spark, destination, version)
    return published_bridge(spark, destination)


def published_bridge(spark: SparkSession, destination: str) -> DataFrame:
    """The published monthly bridge, in month order."""
    return read_published(spark, destination, BRIDGE).select(*rev.MONTHLY_COLUMNS).orderBy("month_date")


def published_set_aside(spark: SparkSession, destination: str) -> DataFrame:
    """Subscription rows that the published bridge leaves out, with reasons and numbers of copies."""
    return read_published(spark, destination, SET_ASIDE)


def month_end_close(spark: SparkSession, location: str, destination: str | None = None,
                    run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Close the months up to the last full one before ``run_date`` and return the published bridge."""
    return close_month(read_raw(spark, location), destination or fresh_folder(spark, "close"), run_date)
