"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbridge.llm.storage import store


def flattened_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """One row per source with its target ``weight``: its row count to the power ``exponent``.

    1 keeps the sources' shares, 0 makes them equal.
    """
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... as an array, to where it is 1 in double precision."""
    last = (rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(done: Column, k: Column) -> Column:
        log_p = done["log_p"] + F.log(rate) - F.log(k)
        return F.struct(log_p.alias("log_p"), F.array_append(done["steps"], F.element_at(done["steps"], -1) + F.exp(log_p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda done: done["steps"])


def uniform(*columns: Column) -> Column:
    """A number in (0, 1) fixed by the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12).cast("double") + 0.5) / float(1 << 52)


def mix_sources(docs: DataFrame, weights: DataFrame, rows: int | None = None, seed: int = 17,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Repeat or leave out documents so that sources get their target weights, in a globally shuffled order.

    ``weights`` has a row for each ``source`` with its ``weight`` of any scale; ``rows`` is the expected
    size of the result, by default that of ``docs``. The mean repetition rate of a source's documents is
    its target number of rows over its present one. How often a document occurs is a Poisson number with
    that mean, found by inverting the distribution at a hash of ``seed``, ``key`` and ``text``: the same in
    every run and task. Returns the columns of ``docs``, of whatever names, unchanged, and the copy's number
    from 1 as a struct ``(document, copy)``.

    Null is a source like any other; sources without a weight, or with none above 0, are left out.
    Repeated identical rows get the same number of copies each. An empty table gives no rows.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    known = counts.join(weights.where("weight > 0"), counts["source"].eqNullSafe(weights["source"])).select(counts["source"], "n", "weight")
    known = store(known, "sources")
    total = known.agg(F.sum("weight"), F.sum("n")).first()
    target = rows if rows is not None else (total[1] or 0)
    steps = known.select(F.col("source").alias("of"), poisson_steps(target * F.col("weight") / (total[0] or 1.0) / F.col("n")).alias("steps"))
    steps = store(steps, "steps")

    at = uniform(F.lit(seed), F.col(key), F.col(text))
    rows_in = docs.select(F.struct("*").alias("document"), F.col(source).alias("source"), at.alias("at"))
    joined = rows_in.join(steps, rows_in["source"].eqNullSafe(steps["of"]))
    copies = joined.select("document", "at", F.size(F.filter("steps", lambda s: s < F.col("at"))).alias("n"))
    copies = copies.where("n > 0").select("document", "at", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    place = copies.withColumn("place", F.xxhash64(F.lit(seed), "at", "copy"))
    return place.repartition("place").sortWithinPartitions("place").select("document", "copy")
