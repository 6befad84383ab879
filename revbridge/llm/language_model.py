"""Document log-likelihood under a gated recurrent language model with a class-factored softmax.

The model predicts a word's class from its state, then the word within the class. Frequent words have
learned scores within their classes. All others are classed by their last two bytes, and share a class's
probability by their counts in the whole corpus, with a small part for words never seen. So the model gives
every text a proper probability, however large the vocabulary.

Counts and recurrent weights are learned from all training documents. Every task reads its documents whole, by
backpropagation truncated to ``STEPS`` words, and the tasks' weights are averaged.
When scoring, the state is carried through the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.llm.batches import slices
from revbridge.llm.recurrent import Adam, backward, by_row, forward
from revbridge.llm.storage import store
from revbridge.llm.words import scan_words

TASK_TOKENS, SLICES = 1_000_000, 64
STEPS, LANES, UPDATES, RATE, SIZE = 16, 512, 120, 0.03, 24
CLASS_WORDS, CLASSES, ENDINGS = 64, 32, 64
LOOKUP_WORDS = 1 << 17
END = np.uint64(1)
SMOOTHING = 0.1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending classes of each text's lower-cased words and its end, and where each text starts."""
    words = scan_words(texts, lower=True)
    last = words.data[words.end - 1].astype(np.int64)
    last = np.where((last >= 65) & (last <= 90), last + 32, last)
    before = np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0)
    ending = (last * 31 + (before | 32) * 7) % ENDINGS
    ends = words.first[1:]
    return np.insert(words.hash, ends, END), np.insert(ending, ends, 0), words.first + np.arange(len(words.first))


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(hash, ending, n)`` of every distinct token of the rows ``(id, text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, ending, _ = tokens(batch.column(1))
            distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(ending[first].astype(np.int32)), pa.array(n)], ["hash", "ending", "n"])

    return docs.mapInArrow(count, "hash long, ending int, n long").groupBy("hash").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent tokens, sorted by hash, with their counts and frequency ranks; and corpus totals."""

    hash: np.ndarray
    count: np.ndarray
    rank: np.ndarray
    total: int
    distinct: int
    ending_log: np.ndarray  # natural log of what the counts of each ending's rarer words are divided by
    ending_mass: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and rank of each token; -1 where it isn't among the most frequent."""
        if not len(self.hash):
            return np.full(len(hashes), -1), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)
        found = self.hash[at] == hashes
        return np.where(found, self.count[at], -1), np.where(found, self.rank[at], -1)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Reads at most ``LOOKUP_WORDS`` tokens and one row for each ending to the driver."""
    top = counts.orderBy(F.desc("n"), "hash").limit(LOOKUP_WORDS).toPandas()
    hashes, n, ending = top["hash"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), top["ending"].to_numpy(np.int64)
    mass, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("mass"), F.count("*").alias("kinds")).collect():
        mass[row.ending], kinds[row.ending] = row.mass, row.kinds
    total, distinct = int(mass.sum()), int(kinds.sum())
    learned = CLASS_WORDS * CLASSES
    mass -= np.bincount(ending[:learned], n[:learned], ENDINGS)
    kinds -= np.bincount(ending[:learned], minlength=ENDINGS)
    order, divisor = np.argsort(hashes), mass + SMOOTHING * (kinds + 1)
    return Vocabulary(hashes[order], n[order], order, total, distinct, np.log(divisor), divisor)


class Model:
    """Classes 0 to ``CLASSES`` - 1 hold learned words by frequency, the rest are endings."""

    def __init__(self, words: Vocabulary, seed: int = 3):
        rng = np.random.default_rng(seed)
        learned = CLASS_WORDS * CLASSES
        n = np.full(learned, 1e-6)
        inside = words.rank < learned
        n[words.rank[inside]] = words.count[inside]
        n = n.reshape(CLASSES, CLASS_WORDS)
        self.arrays = {
            "inputs": rng.normal(0, 0.1, (learned + ENDINGS, 3 * SIZE)).astype(np.float32),
            "recurrent": rng.normal(0, 0.2, (SIZE, 3 * SIZE)).astype(np.float32),
            "classes": np.zeros((SIZE + 1, CLASSES + ENDINGS), np.float32),
            "words": np.zeros((CLASSES, SIZE + 1, CLASS_WORDS), np.float32),
        }
        self.arrays["classes"][-1] = np.log(np.concatenate([n.sum(axis=1), words.ending_mass]))
        self.arrays["words"][:, -1] = np.log(n)

    def symbols(self, rank: np.ndarray, ending: np.ndarray) -> np.ndarray:
        """The input and output symbol of each token: its rank if learned, else its ending's."""
        learned = CLASS_WORDS * CLASSES
        return np.where((rank >= 0) & (rank < learned), rank, learned + ending)

    def log_probability(self, states: np.ndarray, symbols: np.ndarray, gradients: dict | None = None) -> np.ndarray:
        """Natural log of each symbol's probability given its state; optionally the gradients of its negative mean."""
        x = np.concatenate([states, np.ones((len(states), 1), np.float32)], axis=1)
        learned, rows = symbols < CLASS_WORDS * CLASSES, np.arange(len(symbols))
        own = np.where(learned, symbols // CLASS_WORDS, symbols - CLASS_WORDS * CLASSES + CLASSES)
        scores = x @ self.arrays["classes"]
        scores -= scores.max(axis=1, keepdims=True)
        chosen = scores[rows, own]
        np.exp(scores, out=scores)
        total = scores.sum(axis=1)
        out = chosen - np.log(total)
        if gradients is not None:
            scores /= total[:, None] * len(symbols)
            scores[rows, own] -= 1 / len(symbols)
            gradients["classes"], d_x = x.T @ scores, scores @ self.arrays["classes"].T
            gradients["words"] = np.zeros_like(self.arrays["words"])
        order = np.argsort(own, kind="stable")
        bounds = np.searchsorted(own[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            at = order[bounds[k]:bounds[k + 1]]
            if not len(at):
                continue
            part, word = x[at], symbols[at] % CLASS_WORDS
            scores = part @ self.arrays["words"][k]
            scores -= scores.max(axis=1, keepdims=True)
            chosen = scores[np.arange(len(at)), word]
            np.exp(scores, out=scores)
            total = scores.sum(axis=1)
            out[at] += chosen - np.log(total)
            if gradients is not None:
                scores /= total[:, None] * len(symbols)
                scores[np.arange(len(at)), word] -= 1 / len(symbols)
                gradients["words"][k] = part.T @ scores
                d_x[at] += scores @ self.arrays["words"][k].T
        if gradients is not None:
            gradients["states"] = d_x[:, :-1]
        return out

    def train(self, symbols: np.ndarray, end: int) -> None:
        """Learns once from a whole stream of documents, each closed by ``end``, read in up to ``LANES`` parallel parts.

        A short stream is read in fewer parts, so that it still gives about ``UPDATES`` updates, each a smaller one.
        """
        n = len(symbols) - 1
        if n <= 0:
            return
        lanes = max(1, min(LANES, n // (STEPS * UPDATES)))
        length = -(-n // lanes)
        at, optimiser = np.arange(lanes) * length, Adam(self.arrays, RATE * (lanes / LANES) ** 0.5)
        h = np.zeros((lanes, SIZE), np.float32)
        for start in range(0, length, STEPS):
            place = at + np.arange(start, min(start + STEPS, length))[:, None]
            inside = place < n
            place = np.where(inside, place, 0)
            given, wanted = symbols[place], symbols[place + 1]
            keep = (given != end).astype(np.float32)
            states, trace = forward(self.arrays["inputs"][given], keep, h, self.arrays["recurrent"])
            gradients: dict = {}
            self.log_probability(states[inside], wanted[inside], gradients)
            d_states = np.zeros_like(states)
            d_states[inside] = gradients.pop("states")
            d_x, gradients["recurrent"] = backward(d_states, keep, trace, self.arrays["recurrent"])
            gradients["inputs"] = by_row(given[inside], d_x[inside])
            optimiser.update(gradients)
            h = states[-1]

    def score(self, symbols: np.ndarray, first: np.ndarray, end: int, lanes: int = 2048) -> np.ndarray:
        """Natural log probability of each document ``symbols[first[i]:first[i + 1]]``, whole, its end included."""
        lengths, out = np.diff(first), np.zeros(len(first) - 1)
        given = np.concatenate([[end], symbols[:-1]])
        given[first[:-1]] = end
        order = np.argsort(-lengths, kind="stable")
        for low in range(0, len(order), lanes):
            docs = order[low:low + lanes]
            h = np.zeros((len(docs), SIZE), np.float32)
            for start in range(0, int(lengths[docs[0]]), STEPS):
                docs = docs[:np.searchsorted(-lengths[docs], -start)]  # those longer than start
                steps = min(STEPS, int(lengths[docs[0]]) - start)
                place = first[docs] + np.arange(start, start + steps)[:, None]
                inside = np.arange(start, start + steps)[:, None] < lengths[docs]
                place = np.where(inside, place, 0)
                states, _ = forward(self.arrays["inputs"][given[place]], np.ones(place.shape, np.float32), h[:len(docs)], self.arrays["recurrent"])
                h = states[-1]
                row = np.broadcast_to(docs, place.shape)[inside]
                out += np.bincount(row, self.log_probability(states[inside], symbols[place[inside]]), len(out))
        return out


def learn(model: Model, encoded: DataFrame, tasks: int, end: int) -> None:
    """Trains ``model`` on all rows ``(symbols)``, dealt to ``tasks`` tasks, whose weights are averaged by their tokens.

    The weights are averaged in ``SLICES`` parts, so that the driver reads one set of them, however many tasks.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.array([end], np.int32), *(batch.column(0).flatten().to_numpy() for batch in batches)]
        symbols = np.concatenate(parts)
        if len(symbols) > 1:
            model.train(symbols, end)
            slices = np.array_split(np.concatenate([a.ravel() for a in model.arrays.values()]), SLICES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(SLICES, dtype=np.int32)), pa.array(np.full(SLICES, len(symbols) - 1)), pa.array(slices, pa.list_(pa.float32()))], ["slice", "n", "weights"])

    def average(rows: pa.Table) -> pa.Table:
        n = rows["n"].to_numpy()
        weights = rows["weights"].combine_chunks().flatten().to_numpy().reshape(len(n), -1)
        return pa.table({"slice": rows["slice"][:1], "weights": pa.array([n / n.sum() @ weights], pa.list_(pa.float64()))})

    trained = encoded.repartition(tasks).mapInArrow(train, "slice int, n long, weights array<float>")
    rows = trained.groupBy("slice").applyInArrow(average, "slice int, weights array<double>").collect()
    if rows:
        flat, at = np.concatenate([row.weights for row in sorted(rows)]), 0
        for name, a in model.arrays.items():
            model.arrays[name] = flat[at:at + a.size].reshape(a.shape).astype(np.float32)
            at += a.size


def score_documents(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text of ``docs``, from counts and a model learned from ``training``.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in ``training``),
    ``train_tokens``, ``base_score`` (each token by its smoothed share of the training tokens) and ``score``
    (the recurrent model). Keys are whole numbers, once each; rows with a null key are left out. Null and
    blank texts are just an end. Other columns are ignored.
    """
    pick = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    counts = store(count_tokens(pick(training)), "counts")
    words = vocabulary(counts)
    model = Model(words)
    _, rank = words.find(np.array([END]))
    end = int(model.symbols(rank, np.array([0]))[0])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, ending, first = tokens(batch.column(1))
            symbols = model.symbols(words.find(hashes)[1], ending).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(symbols))], ["symbols"])

    encoded = store(pick(training).mapInArrow(encode, "symbols array<int>"), "encoded")
    learn(model, encoded, -(-words.total // TASK_TOKENS) or 1, end)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        divisor = np.log10(words.total + SMOOTHING * (words.distinct + 1))
        for batch in slices(batches, limit=8 << 20):
            hashes, ending, first = tokens(batch.column(1))
            n, rank = words.find(hashes)
            symbols, known = model.symbols(rank, ending), n >= 0
            by_count = np.where(known, np.log10(np.maximum(n, 0) + SMOOTHING), 0)
            spread = symbols >= CLASS_WORDS * CLASSES
            within = np.where(spread, by_count - words.ending_log[ending] / np.log(10), 0)
            total = lambda x: np.add.reduceat(x, first[:-1]) if len(first) > 1 else np.zeros(0)
            rest = [hashes[a:b][~known[a:b]].view(np.int64) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), pa.array(total(known.astype(np.int64)), pa.int64()), pa.array(total(by_count - divisor), pa.float64()),
                 pa.array(model.score(symbols, first, end) / np.log(10) + total(within), pa.float64()), pa.array(rest, pa.list_(pa.int64()))],
                ["id", "n_tokens", "n_known", "base_score", "score", "rest"])

    scored = store(pick(docs).mapInArrow(score, "id long, n_tokens long, n_known long, base_score double, score double, rest array<long>"), "scored")
    rare = scored.select("id", F.explode("rest").alias("hash")).groupBy("id", "hash").count()
    rare = rare.join(counts.select("hash", "n"), "hash", "left").groupBy("id").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("count")).otherwise(0)).alias("more"),
        F.sum(F.col("count") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs"))
    add = lambda column, by: (F.col(column) + F.coalesce(by, F.lit(0))).alias(column)
    return scored.drop("rest").join(rare, "id", "left").select(
        F.col("id").alias(key), "n_tokens", add("n_known", "more"), F.lit(words.total).cast("long").alias("train_tokens"), add("base_score", "logs"), add("score", "logs"))
