"""Checks of the marts as they are stored, without rebuilding them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.plans.checks import DECLARED_CHECKS, violation_counts
from revbridge.plans.refresh import MART_COLUMNS
from revbridge.settings import MART_NAMES
from revbridge.sources.marts import read_mart

MART_CHECKS = tuple(check for check in DECLARED_CHECKS if check.dataset in MART_NAMES)


class StoredMartError(RuntimeError):
    """A stored mart is missing or breaks a check."""


def check_label(check) -> str:
    """``column:kind``, the columns joined by ``+``; identities over whole rows go by their kind alone."""
    if check.kind in ("delta_arithmetic", "waterfall_reconciles", "month_chain"):
        return check.kind
    return f"{check.column.replace(',', '+')}:{check.kind}"


def stored_marts(spark: SparkSession, destination: str) -> dict[str, DataFrame]:
    """The checked marts that can be read with all their columns; a missing or unreadable one is left out."""
    found = {}
    for name in sorted({check.dataset for check in MART_CHECKS}):
        try:
            found[name] = read_mart(spark, destination, name).select(*MART_COLUMNS[name])
        except AnalysisException:  # no such folder, no files in it, or a column is gone
            continue
    return found


def check_stored_marts(spark: SparkSession, destination: str) -> DataFrame:
    """One row per check of the marts under ``destination``: its violations, and ``pass`` or ``error``.

    Only stored rows are read.  A repeated key or a value outside its list counts once, any other fault once per
    row.  All checks run, whatever others find.  Where a mart that a check needs is missing or lacks a column,
    its status is ``error`` and its violations are NULL.  :func:`require_sound_marts` turns errors into an exception.
    """
    marts = stored_marts(spark, destination)
    needed = lambda check: {check.dataset, *(check.argument[:1] if check.kind == "relationships" else ())}
    possible = [check for check in MART_CHECKS if needed(check) <= marts.keys()]
    labels = [(check.dataset, check_label(check), possible.index(check) + 1 if check in possible else None)
              for check in MART_CHECKS]
    named = spark.createDataFrame(labels, "mart_name string, check_name string, check_id int")
    counts = violation_counts(marts, possible) if possible else spark.createDataFrame([], "check_id int, violations bigint")
    status = F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.lit("error"))
    return named.join(counts, "check_id", "left").select(
        "mart_name", "check_name", F.col("violations").cast(T.LongType()), status.alias("status"))


def require_sound_marts(report: DataFrame) -> None:
    """Raise :class:`StoredMartError`, naming every failed check, if the report has any."""
    failed = report.where(F.col("status") == "error").orderBy("mart_name", "check_name").collect()
    if failed:
        raise StoredMartError("; ".join(f"{r.mart_name} {r.check_name}: {r.violations}" for r in failed))
