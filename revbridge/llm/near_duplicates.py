"""Near-duplicate documents by MinHash with tensored bands.

A document's set of word shingles is summarised by two small collections of hashes, each of a few minimum
hashes. Every pair of one hash from either collection is the key of a table, so ``collection`` squared
tables need only twice ``collection`` hashes. Documents that share a key in any table are candidates; they
are linked only if their full sets are similar enough.

Most candidates that are not similar enough are told by a sketch: whether the number of shingles in each of 1,024
bins is odd. Two sets differ in at least as many shingles as their sketches do in bins, so no link is lost.

With three minimum hashes to a hash and ten hashes to a collection, a pair of documents at similarity 0.8
shares no table with a probability of 0.0015, one at 0.9 with 0.000004. Most pairs missed are still joined
through a third document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbridge.llm.batches import slices
from revbridge.llm.storage import store
from revbridge.llm.words import mix, scan_words, windows

WIDTH, COLLECTION, SEED = 3, 10, 29
BINS, TEXT_BYTES = 1024, 1 << 20
SIGNATURE = "id long, n_shingles long, digest long, left array<long>, right array<long>, odd array<long>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text, A-Z lower-cased; a text shorter than ``size`` words is one shingle."""
    words = scan_words(texts, lower=True)
    hashes, first = windows(words, size)
    bounds = np.searchsorted(first, words.first)
    for i in range(len(texts)):
        own = hashes[bounds[i]:bounds[i + 1]]
        if not len(own) and words.first[i] < words.first[i + 1]:
            rest, total = words.hash[words.first[i]:words.first[i + 1]], np.uint64(len(words.hash[words.first[i]:words.first[i + 1]]))
            own = np.array([total], np.uint64)
            for h in rest:
                own = mix(own + h)
        yield np.unique(own)


def odd_bins(own: np.ndarray) -> np.ndarray:
    """One bit for each of ``BINS`` equal ranges of hashes, set if the set has an odd number of shingles there."""
    shift = np.uint64(64 - BINS.bit_length() + 1)
    return np.packbits(np.bincount((own >> shift).astype(np.int64), minlength=BINS) & 1).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``id``, set size, set digest, the two hash collections and the sketch of every row of ``docs`` ``(id, text)``."""
    salts = mix(np.arange(1, 2 * WIDTH * COLLECTION + 1, dtype=np.uint64) * np.uint64(SEED))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=TEXT_BYTES):
            sizes, digests, halves, odd = [], [], [], []
            for own in shingle_sets(batch.column(1), size):
                sizes.append(len(own))
                odd.append(odd_bins(own))
                digests.append(mix(own).sum(dtype=np.uint64) if len(own) else 0)
                least = np.array([((own ^ s) * np.uint64(0x9E3779B97F4A7C15)).min() for s in salts]) if len(own) else np.zeros(len(salts), np.uint64)
                least = mix(least).reshape(-1, WIDTH)
                halves.append(mix(least[:, 0] + mix(least[:, 1] + mix(least[:, 2]))))
            both = np.array(halves, np.uint64).reshape(-1, 2, COLLECTION).view(np.int64)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(both) + 1) * COLLECTION, pa.int32()), pa.array(both[:, k].ravel())) for k in (0, 1)]
            lists.append(pa.ListArray.from_arrays(pa.array(np.arange(len(odd) + 1) * (BINS // 64), pa.int32()), pa.array(np.concatenate(odd))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(digests, np.uint64).view(np.int64)), *lists],
                ["id", "n_shingles", "digest", "left", "right", "odd"])

    return docs.mapInArrow(sign, SIGNATURE)


def sets_of(docs: DataFrame, size: int) -> DataFrame:
    """``id`` and full shingle set of every row of ``docs`` ``(id, text)``."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=TEXT_BYTES):
            sets = [own.view(np.int64) for own in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.mapInArrow(collect, "id long, shingles array<long>")


def close(m: Column, n: Column, percent: int) -> Column:
    """Whether sets of these sizes can have ``percent`` of their union in common."""
    return 100 * F.least(m, n) >= percent * F.greatest(m, n)


def sketches_allow(x: str, y: str, percent: int) -> Column:
    """Whether the sets of two rows ``x`` and ``y`` can have ``percent`` of their union in common, by their sketches."""
    differing = sum((F.bit_count(F.get(f"{x}.odd", F.lit(i)).bitwiseXOR(F.get(f"{y}.odd", F.lit(i)))) for i in range(BINS // 64)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def likely(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches in ``firsts`` allow a link."""
    x, y = (firsts.select(F.col("id").alias(side), F.struct("n", "odd").alias(name)) for side, name in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").where(sketches_allow("x", "y", percent)).select("a", "b")


def linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of ids in ``docs`` whose full sets have ``percent`` of their union in common."""
    pairs = store(pairs, "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = store(sets_of(docs.join(needed, "id").select("id", "text"), size), "sets")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", (F.size("x") + F.size("y")).alias("n"), F.size(F.array_intersect("x", "y")).alias("common"))
    return store(both.where(100 * F.col("common") >= percent * (F.col("n") - F.col("common"))).select("a", "b"), "links")


def finished(edges: DataFrame) -> bool:
    """Whether every id ``a`` has one edge to an id ``b`` that has none itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR (up = 1 AND down = 1)").count() == 0


def components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in the stored links ``(a, b)`` but the roots: the smallest id it is connected with.

    Alternates two steps until every id points at its root: every id passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. The number of rounds grows with the logarithm of the links.
    """
    def smallest(sided: DataFrame) -> DataFrame:
        least = sided.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        return sided.join(least, "a")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while not finished(edges):
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        small = smallest(large)
        edges = store(small.select("a", F.col("root").alias("b")).union(small.select(F.col("b").alias("a"), F.col("root").alias("b"))).where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def undecided(firsts: DataFrame, roots: DataFrame) -> DataFrame:
    """``(id, n, odd, left, right)`` of the documents that can share a table's key with another group.

    They have a hash of either collection in common with other groups. Only such hashes are kept, so the tables hold
    just the documents that are still to be compared, with all their keys that several groups share.
    """
    grouped = firsts.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root"), F.posexplode(F.concat("left", "right")).alias("place", "hash"))
    hashes = grouped.select("id", "root", (F.col("place") < COLLECTION).alias("is_left"), F.xxhash64("place", "hash").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    kept = hashes.join(store(shared.select("hash"), "shared"), "hash").groupBy("id").agg(
        F.collect_list(F.when(F.col("is_left"), F.col("hash"))).alias("left"), F.collect_list(F.when(~F.col("is_left"), F.col("hash"))).alias("right"))
    kept = kept.where((F.size("left") > 0) & (F.size("right") > 0))
    return store(kept.join(firsts.select("id", "n", "odd"), "id"), "undecided")


def tables(grouped: DataFrame, *columns: str) -> DataFrame:
    """``(bucket, root, id, n)`` and ``columns``: the keys of every row ``(id, n, root, left, right)`` in all tables."""
    half = grouped.select("root", "id", "n", *columns, F.explode("left").alias("l"), "right")
    full = half.select("root", "id", "n", *columns, "l", F.explode("right").alias("r"))
    return full.select(F.xxhash64("l", "r").alias("bucket"), "root", "id", "n", *columns)


def with_least(firsts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of each id with the smallest one of its buckets, in the tables of hashes at equal places."""
    keys = firsts.select("id", "n", F.posexplode(F.arrays_zip("left", "right")).alias("i", "both"))
    keys = store(keys.select(F.xxhash64("i", "both").alias("bucket"), "id", "n"), "keys")
    least = keys.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("least"), F.max("id").alias("last"))
    least = store(least.where("least.id < last").select("bucket", "least"), "buckets")
    met = keys.join(least, "bucket").where("id != least.id").where(close(F.col("n"), F.col("least.n"), percent))
    return met.select(F.col("least.id").alias("a"), F.col("id").alias("b")).distinct()


def between_outer(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of one id each from the first and the last group of every bucket that holds several.

    Which member stands for its group differs from bucket to bucket, so that a group's fringe is met too.
    """
    member = F.struct("root", F.xxhash64("bucket", "id").alias("turn"), "id", "n")
    ends = tables(grouped).groupBy("bucket").agg(F.min(member).alias("x"), F.max(member).alias("y"))
    ends = ends.where("x.root < y.root").where(close(F.col("x.n"), F.col("y.n"), percent))
    return ends.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def between_all(grouped: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of ids that share a bucket, lie in different groups and can be linked.

    That is judged by size, and by the sketches ``odd`` of rows that have them.
    """
    sketch = [c for c in grouped.columns if c == "odd"]
    several = tables(grouped).groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = tables(grouped, *sketch).join(store(several.select("bucket"), "buckets"), "bucket")
    apart = store(apart, "apart")
    x, y = apart.alias("x"), apart.alias("y")
    same = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.root") != F.col("y.root"))
    able = close(F.col("x.n"), F.col("y.n"), percent) & (sketches_allow("x", "y", percent) if sketch else F.lit(True))
    return x.join(y, same & able).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over links, for every document.

    ``key`` is a whole number. Two documents are linked if the intersection of their sets of
    ``shingle_words``-word shingles is at least ``percent`` of the union. Documents of equal sets are joined
    without comparing, so copies cost no pairs. The others are compared in three steps, each between the groups
    that the one before has left: with the smallest of a bucket, in a tenth of the tables; between the outermost
    groups of each bucket; and all remaining candidates. So a large group of near copies costs a few comparisons
    for each member, and no candidate is passed over.

    Null and blank texts have an empty set and are a group of their own. Rows with a null key are left out;
    rows that repeat a key count once, by the larger set. Other columns are ignored.
    """
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = store(signatures(named, shingle_words).groupBy("id").agg(F.max(F.struct("n_shingles", "digest", "left", "right", "odd")).alias("s")).select("id", "s.*"), "signatures")
    sized = F.struct("id", "left", "right", "odd")
    firsts = signed.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min(sized).alias("s"))
    firsts = store(firsts.select("digest", F.col("n_shingles").alias("n"), "s.*"), "firsts")

    roots = components(linked(likely(with_least(firsts, percent), firsts, percent), named, shingle_words, percent))
    open_rows = undecided(firsts, roots)
    for candidates in (between_outer, between_all):
        grouped = store(open_rows.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "grouped")
        more = linked(likely(candidates(grouped, percent), firsts, percent), named, shingle_words, percent)
        if not more.isEmpty():
            roots = components(roots.select(F.col("root").alias("a"), F.col("id").alias("b")).union(more))

    first_of = firsts.select("digest", F.col("n").alias("n_shingles"), F.col("id").alias("first"))
    placed = first_of.join(roots, F.col("first") == F.col("id"), "left").select("digest", "n_shingles", F.coalesce("root", "first").alias("component_id"))
    placed = store(placed, "placed")
    out = signed.join(placed, ["digest", "n_shingles"], "left")
    return out.select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
