"""Approximate nearest vectors by cosine, with a navigable small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard's hierarchical graph is stored as one row of flat
arrays, so it can be searched in any task: the graph comes first, then a block of queries. Results of all shards
are merged.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revbridge.llm.storage import store

SHARD_ROWS, BLOCK_QUERIES = 8192, 8192
SMALL_SHARDS = 24  # Every query visits every shard, so beyond this number shards grow first, up to four times.
DEGREE, BUILD_WIDTH, SEARCH_WIDTH = 12, 48, 192


class Graph:
    """A hierarchical graph over unit vectors; ``links[level, row]`` holds neighbours, padded with -1."""

    def __init__(self, unit: np.ndarray, links: np.ndarray | None = None, entry: int = 0):
        self.unit, self.links, self.entry = unit, links, entry
        self.seen, self.mark = np.zeros(len(unit), np.int64), 0

    def search(self, query: np.ndarray, starts: list[int], level: int, width: int) -> list[tuple[float, int]]:
        """Up to ``width`` rows near ``query``, nearest first, with their cosines."""
        self.mark += 1
        self.seen[starts] = self.mark
        found = [(float(self.unit[s] @ query), s) for s in starts]
        todo = [(-c, s) for c, s in found]
        heapq.heapify(found)
        heapq.heapify(todo)
        links, seen, unit = self.links[level], self.seen, self.unit
        while todo:
            cosine, row = heapq.heappop(todo)
            if len(found) >= width and -cosine < found[0][0]:
                break
            near = links[row]
            near = near[near >= 0]
            near = near[seen[near] != self.mark]
            if not len(near):
                continue
            seen[near] = self.mark
            for c, n in zip((unit[near] @ query).tolist(), near.tolist(), strict=True):
                if len(found) < width:
                    heapq.heappush(found, (c, n))
                elif c > found[0][0]:
                    heapq.heapreplace(found, (c, n))
                else:
                    continue
                heapq.heappush(todo, (-c, n))
        return sorted(found, reverse=True)

    def spread(self, cosines: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
        """Of ``rows``, nearest first, those nearer to the centre than to any chosen before; then the nearest others."""
        between, kept = self.unit[rows] @ self.unit[rows].T, []
        closest = np.full(len(rows), -2.0)
        for i in range(len(rows)):
            if closest[i] < cosines[i]:
                kept.append(i)
                if len(kept) == most:
                    break
                np.maximum(closest, between[i], out=closest)
        if len(kept) < most:
            kept += [i for i in range(len(rows)) if i not in set(kept)][:most - len(kept)]
        return rows[kept]

    def connect(self, level: int, row: int, near: np.ndarray) -> None:
        links = self.links[level]
        most = links.shape[1] if level == 0 else DEGREE
        links[row, :len(near)] = near
        for n in near.tolist():
            free = int((links[n] >= 0).sum())
            if free < most:
                links[n, free] = row
            else:
                rows = np.append(links[n][:most], row)
                cosines = self.unit[rows] @ self.unit[n]
                order = np.argsort(-cosines)
                links[n, :most] = self.spread(cosines[order], rows[order], most)

    @classmethod
    def build(cls, unit: np.ndarray, seed: int = 7) -> Graph:
        heights = np.minimum(-np.log(1 - np.random.default_rng(seed).random(len(unit))) / np.log(DEGREE), 5).astype(int)
        graph = cls(unit, np.full((heights.max(initial=0) + 1, len(unit), 2 * DEGREE), -1, np.int32))
        top = int(heights[0]) if len(unit) else 0
        for row in range(1, len(unit)):
            starts, height = [graph.entry], int(heights[row])
            for level in range(top, -1, -1):
                found = graph.search(unit[row], starts, level, BUILD_WIDTH if level <= height else 1)
                starts = [r for _, r in found]
                if level <= height:
                    graph.connect(level, row, graph.spread(np.array([c for c, _ in found]), np.array(starts), DEGREE))
            if height > top:
                graph.entry, top = row, height
        graph.top = top
        return graph

    def nearest(self, query: np.ndarray, top: int, width: int) -> list[int]:
        starts = [self.entry]
        for level in range(top, 0, -1):
            starts = [self.search(query, starts, level, 1)[0][1]]
        return [r for _, r in self.search(query, starts, 0, width)]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows ``(id, vector)`` whose vector has a direction: not null or zero, all components finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where("id is not null and vector is not null").where(~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def shard_count(rows: int, shard_rows: int = SHARD_ROWS) -> int:
    """Shards of ``shard_rows`` for small tables, of up to four times as many rows for large ones."""
    return max(1, min(-(-rows // shard_rows), max(SMALL_SHARDS, -(-rows // (4 * shard_rows)))))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard of the rows ``(id, vector)``: its graph, vectors and ids as flat arrays.

    Equal vectors are one node of the graph with several ids, so copies can't crowd out other neighbours.
    """
    shards = shard_count(vectors.count(), shard_rows)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        ids, matrix = rows["id"].to_numpy(), as_matrix(rows["vector"])
        order = np.argsort(ids)
        distinct, node = np.unique(matrix[order], axis=0, return_inverse=True)
        shuffled = np.random.default_rng(len(distinct)).permutation(len(distinct))
        distinct, node = distinct[shuffled], np.argsort(shuffled)[node.ravel()]
        graph = Graph.build((distinct / np.linalg.norm(distinct, axis=1, keepdims=True)).astype(np.float32))
        out = io.BytesIO()
        np.savez(out, ids=ids[order], node=node, vectors=distinct, links=graph.links, place=[graph.entry, graph.top])
        yield pa.RecordBatch.from_arrays([rows["shard"].chunk(0)[:1], pa.array([out.getvalue()], pa.binary())], ["shard", "graph"])

    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", F.col("vector").cast("array<double>").alias("vector"))
    return dealt.repartitionById(shards, "shard").mapInArrow(index, "shard int, graph binary")


def search_graph(stored: bytes, ids: np.ndarray, queries: np.ndarray, k: int, width: int) -> list[tuple[int, int, float]]:
    """``(query id, id, cosine)`` of each query's ``k`` nearest in a stored shard, itself left out."""
    with np.load(io.BytesIO(stored)) as x:
        own, node, vectors, links, (entry, top) = x["ids"], x["node"], x["vectors"], x["links"], x["place"]
    norms = np.linalg.norm(vectors, axis=1)
    graph = Graph((vectors / norms[:, None]).astype(np.float32), links, int(entry))
    by_node = np.argsort(node, kind="stable")
    first, out = np.searchsorted(node[by_node], np.arange(len(vectors) + 1)), []
    for query_id, query in zip(ids.tolist(), queries, strict=True):
        size = np.linalg.norm(query)
        near = np.array(graph.nearest((query / size).astype(np.float32), int(top), width))
        cosines = (vectors[near] * query).sum(axis=1) / (norms[near] * size)
        found = [(-c, i) for c, n in zip(cosines.tolist(), near.tolist(), strict=True)
                 for i in own[by_node[first[n]:min(first[n + 1], first[n] + k + 1)]].tolist() if i != query_id]
        out += [(query_id, i, -c) for c, i in heapq.nsmallest(k, found)]
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                    shard_rows: int = SHARD_ROWS, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the cosine in double precision; ties go to
    the smaller key. All vectors have the same length and whole-number keys. Rows whose key or vector is
    null, or whose vector is zero or has null or non-finite components, take no part. Repeated rows of one
    key may each be found. A query without candidates has no rows.
    """
    named = lambda df: usable(df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")))
    index = store(build_index(named(vectors), shard_rows), "graphs")
    asked = store(named(queries), "queries")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    graphs = index.withColumn("block", each(blocks))
    visits = asked.select("id", F.col("vector").cast("array<double>").alias("vector"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), each(shards).alias("shard"))
    tasks = graphs.unionByName(visits, allowMissingColumns=True).repartitionById(shards * blocks, F.col("shard") * blocks + F.col("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            graphs = batch["graph"].drop_null()
            graph = graphs[0].as_py() if len(graphs) else graph
            rows = batch.filter(batch["id"].is_valid())
            if graph and rows.num_rows:
                found = search_graph(graph, rows["id"].to_numpy(), as_matrix(rows["vector"]), k, width)
                columns = list(zip(*found, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "id", "score"])

    graph_first = tasks.sortWithinPartitions(F.col("id").isNotNull()).select("graph", "id", "vector")
    found = graph_first.mapInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
