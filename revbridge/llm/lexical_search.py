"""Ranked full-text search: exact best documents for each of a set of queries.

A document is a sparse vector with one whole number for each term, a query gives every term a weight, and a score is
their inner product. Each task puts its documents into ball trees. A ball's centre and radius bound the score of every
document in it, so balls are opened best first, and the search ends when none left can reach the results found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.llm.batches import slices
from revbridge.llm.rows import Rows
from revbridge.llm.storage import store
from revbridge.llm.words import scan_words

#: Terms are runs of digits, Latin letters and all characters beyond ASCII; the other bytes lie between them.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
TREE_DOCUMENTS, TREE_BYTES, LEAF_DOCUMENTS = 16_384, 64 << 20, 128
#: Terms of all queries that are searched together; more queries are searched in several passes.
BLOCK_TERMS = 200_000


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, terms)``: the hashes of each query's distinct terms; rows that share a key are one query."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms = scan_words(batch.column(1), lower=True, between=BETWEEN_TERMS)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(terms.text_of)), pa.array(terms.hash.view(np.int64))], [key, "term"])

    schema = T.StructType([queries.schema[key], T.StructField("term", T.LongType())])
    return queries.select(key, text).mapInArrow(scan, schema).groupBy(key).agg(F.collect_set("term").alias("terms"))


def document_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(id, n, terms, times)`` of every row ``(id, text)`` that has a term: how many, and those of the sorted
    ``vocabulary`` by their place in it, with how often each occurs."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = scan_words(batch.column(1), lower=True, between=BETWEEN_TERMS)
            place = np.searchsorted(vocabulary, words.hash)
            known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == words.hash
            found, times = np.unique(words.text_of[known] * len(vocabulary) + place[known], return_counts=True)
            first = pa.array(np.searchsorted(found, np.arange(len(batch) + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(first, pa.array(values, pa.int32())) for values in (found % len(vocabulary), times)]
            out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts, pa.int64()), *lists], ["id", "n", "terms", "times"])
            yield out.filter(pa.array(words.counts > 0))

    return docs.mapInArrow(scan, "id long, n long, terms array<int>, times array<int>")


class Queries:
    """Weighted terms of all queries; ``terms`` are places in the vocabulary."""

    def __init__(self, terms: Rows, weight: np.ndarray):
        self.terms, self.weight = terms, weight
        self.root = np.sqrt(weight)
        self.norm = np.sqrt(Rows(weight[terms.values].astype(float), terms.first).sums())

    def products(self, centre: np.ndarray) -> np.ndarray:
        """Every query's inner product with a vector that holds ``root`` times the terms' values."""
        return Rows(self.root[self.terms.values] * centre[self.terms.values], self.terms.first).sums()


class BallTree:
    """Documents of one batch in nested balls. ``terms`` and ``values`` are rows of the same lengths, none empty.

    Both sides carry the square root of a term's weight, which keeps radii small. ``bounds[node]`` is the most that any
    document below the node can score for each query, rounded up by more than the arithmetic can be off.
    """

    def __init__(self, terms: Rows, values: np.ndarray, queries: Queries, leaf: int = LEAF_DOCUMENTS):
        self.queries, self.leaf = queries, leaf
        self.scaled = Rows(queries.root[terms.values] * values, terms.first)
        self.square = Rows(self.scaled.values ** 2, terms.first).sums()
        self.terms, self.order, self.ranges, self.children, self.bounds = terms, np.arange(len(terms.first) - 1), [], [], []
        self._add(0, len(self.order))
        self.terms, self.values = terms.take(self.order), Rows(values, terms.first).take(self.order)

    def _products(self, rows: np.ndarray, dense: np.ndarray) -> np.ndarray:
        terms, scaled = self.terms.take(rows), self.scaled.take(rows)
        return Rows(scaled.values * dense[terms.values], terms.first).sums()

    def _dense(self, rows: np.ndarray) -> np.ndarray:
        """The mean of some documents."""
        terms, scaled = self.terms.take(rows), self.scaled.take(rows)
        return np.bincount(terms.values, scaled.values, len(self.queries.weight)) / len(rows)

    def _add(self, start: int, stop: int) -> int:
        """Add the ball of the documents in ``order[start:stop]``, which it sorts, and all balls in it."""
        rows, node = self.order[start:stop], len(self.bounds)
        centre = self._dense(rows)
        length = centre @ centre
        distance = self.square[rows] - 2 * self._products(rows, centre) + length
        radius = np.sqrt(max(0.0, distance.max()) + 1e-9 * (self.square[rows].max() + length))
        self.bounds.append((self.queries.products(centre) + self.queries.norm * radius) * (1 + 1e-9) + 1)
        self.ranges.append((start, stop))
        self.children.append(())
        if stop - start > self.leaf:
            far = self._dense(rows[[distance.argmax()]])
            other = self._dense(rows[[(self.square[rows] - 2 * self._products(rows, far)).argmax()]])
            self.order[start:stop] = rows[np.argsort(self._products(rows, far - other), kind="stable")]
            middle = (start + stop) // 2
            self.children[node] = self._add(start, middle), self._add(middle, stop)
        return node

    def search(self, query: int, ids: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """``best``, rows ``(-score, id)`` in order, with this tree's documents among them."""
        weight = np.zeros(len(self.queries.weight), np.int64)
        own = self.queries.terms.values[slice(*self.queries.terms.first[query:query + 2])]
        weight[own] = self.queries.weight[own]
        waiting = [(-self.bounds[0][query], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == k and -bound < -best[-1, 0]:
                break
            for child in self.children[node]:
                heapq.heappush(waiting, (-self.bounds[child][query], child))
            if not self.children[node]:
                start, stop = self.ranges[node]
                first = self.terms.first[start:stop + 1]
                inside = slice(first[0], first[-1])
                scores = np.add.reduceat(self.values.values[inside] * weight[self.terms.values[inside]], first[:-1] - first[0])
                good = np.flatnonzero(scores >= (-best[-1, 0] if len(best) == k else 1))
                if len(good):
                    best = np.concatenate([best, np.stack([-scores[good], ids[self.order[start:stop][good]]], axis=1)])
                    best = best[np.lexsort((best[:, 1], best[:, 0]))[:k]]
        return best


def term_values(times: np.ndarray, n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """A term's part in the score of a document with ``n`` terms: it saturates, and counts less in long documents."""
    length = 10 + 90 * n * documents // total
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def search_vectors(vectors: DataFrame, queries: Queries, names: pa.Array, key: str, key_type: T.DataType, k: int, documents: int, total: int) -> DataFrame:
    """``(key, id, score)``: the best ``k`` documents of each task for each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64)] * len(names)
        for batch in trees(batches):
            terms = Rows(batch["terms"].values.to_numpy(), np.append(0, np.cumsum(batch["terms"].value_lengths())))
            n = np.repeat(batch["n"].to_numpy(), np.diff(terms.first))
            values = term_values(batch["times"].values.to_numpy().astype(np.int64), n, documents, total)
            tree, ids = BallTree(terms, values, queries), batch["id"].to_numpy()
            best = [tree.search(q, ids, found, k) for q, found in enumerate(best)]
        rows = np.concatenate([np.zeros((0, 2), np.int64), *best])
        query = np.repeat(np.arange(len(names)), list(map(len, best)))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(query)), pa.array(rows[:, 1]), pa.array(-rows[:, 0])], [key, "id", "score"])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
        """Batches of up to ``TREE_DOCUMENTS`` rows, fewer where they hold very many terms."""
        held = []
        for batch in batches:
            for at in range(0, len(batch), TREE_DOCUMENTS):
                part = batch.slice(at, TREE_DOCUMENTS)
                if held and (sum(map(len, held)) + len(part) > TREE_DOCUMENTS or sum(p.nbytes for p in [*held, part]) > TREE_BYTES):
                    yield joined(held)
                    held = []
                held.append(part)
        if held:
            yield joined(held)

    def joined(held: list[pa.RecordBatch]) -> dict[str, pa.Array]:
        whole = pa.Table.from_batches(held).combine_chunks()
        return {name: whole[name].chunk(0).take(pa.array(np.arange(len(whole)))) for name in whole.column_names}

    schema = T.StructType([T.StructField(key, key_type), T.StructField("id", T.LongType()), T.StructField("score", T.LongType())])
    return vectors.where(F.size("terms") > 0).mapInArrow(search, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``(query_key, rank, key, score)``: the ``k`` best rows of ``docs`` for each query, best first, ties by smaller key.

    Terms are compared with A-Z lower-cased. With N documents that have terms, L terms in all of them, n in a document,
    a term in df documents and tf times in this one, it adds its weight floor(1000 ln((2N + 2) / (2df + 1))) times
    10^9 tf div (1000 tf + 8 (10 + 90 n N div L)). Only scores above 0 count, so queries and documents without terms
    have no rows. Rows that share a query key are one query; repeated documents each count; documents with a null key
    (a whole number) are left out; other columns are ignored.
    """
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    asked = store(query_terms(queries, query_key, query_text), "queries")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    found = None
    for block in range(max(1, blocks)):
        rows = asked.where(F.pmod(F.xxhash64(query_key), F.lit(max(1, blocks))) == block)
        part = rank_block(named, rows, k, query_key)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy(query_key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(query_key, "rank", F.col("id").alias(key), "score")


def rank_block(docs: DataFrame, asked: DataFrame, k: int, query_key: str) -> DataFrame:
    """``(query_key, id, score)`` of the best rows ``(id, text)`` of each task for a bounded number of queries."""
    rows = asked.toArrow().combine_chunks()
    names, lists = rows[query_key], rows["terms"]
    names, lists = (c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in (names, lists))
    hashes = lists.flatten().to_numpy().view(np.uint64)
    vocabulary, place = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], T.StructType([asked.schema[query_key], T.StructField("id", T.LongType()), T.StructField("score", T.LongType())]))
    vectors = store(document_vectors(docs, vocabulary), "vectors")
    documents, total = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    terms = Rows(place, np.append(0, np.cumsum(lists.value_lengths())))
    return search_vectors(vectors, Queries(terms, weight), names, query_key, asked.schema[query_key].dataType, k, documents, total)
