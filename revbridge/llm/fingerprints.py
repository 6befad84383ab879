"""Fingerprints of texts that can be merged and compared whatever the texts' lengths.

A text's word shingles are hashed evenly over a fixed range, and its fingerprint keeps every hash in the range's first
part. So the fingerprint grows with the text, and what two of them share is a fair sample of what the texts share: a
short text is recognised inside a long one, which a sketch of fixed size would miss. A text without a hash in that part
keeps its smallest one, so only texts without words have an empty fingerprint.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One in this many hashes is kept; a power of two.
SHARE = 8
SPACE = "[\\x20\\x09-\\x0D]+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash from 0 up to 2^63 of every run of ``size`` words; of all words if there are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(words, i, F.lit(size))), 1))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<long>"))


def retained(hashes: Column, share: int = SHARE) -> Column:
    """The distinct hashes in the first ``share``-th of the range, in order, or else the smallest of all."""
    def keep(all_hashes: Column) -> Column:
        low = F.filter(all_hashes, lambda h: h < (1 << 63) // share)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).when(F.size(all_hashes) > 0, F.array(F.array_min(all_hashes))).otherwise(low)

    return once(hashes, keep)


def fingerprint(text: Column, size: int = SHINGLE_WORDS, share: int = SHARE) -> Column:
    """The fingerprint of a whole text; empty for null and for texts without words."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
    return retained(once(words, lambda w: shingle_hashes(w, size)), share)


def merged(one: Column, other: Column, share: int = SHARE) -> Column:
    """The fingerprint of two texts' shingles together, from their fingerprints alone."""
    return retained(F.concat(one, other), share)


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    return F.when(F.size(one) == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / F.size(one))


def resemblance(one: Column, other: Column) -> Column:
    """Estimated share of both texts' shingles that they have in common; 1 if neither has any."""
    common = F.size(F.array_intersect(one, other))
    every = F.size(one) + F.size(other) - common
    return F.when(every == 0, 1.0).otherwise(common / every)


def written(hashes: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every row's whole text in the column ``name``, replacing one of that name."""
    return docs.withColumn(name, fingerprint(F.col(text)))


def group_fingerprints(fingerprints: DataFrame, group: str, name: str = "fingerprint", share: int = SHARE) -> DataFrame:
    """``(group, hash)``: the merged fingerprint of all rows of each group, such as a source or a shard.

    It is as large as the group's texts need, so it has a row for each hash. Groups without words have none.
    """
    hashes = fingerprints.select(group, F.explode(name).alias("hash")).distinct()
    least = hashes.groupBy(F.col(group).alias("of")).agg(F.min("hash").alias("least"))
    kept = (F.col("hash") < (1 << 63) // share) | (F.col("hash") == F.col("least"))
    return hashes.join(least, F.col(group).eqNullSafe(F.col("of"))).where(kept).select(group, "hash")
