"""Toxicity of whole texts by a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters as a learned vector of its own and as the
sum of learned vectors of its character runs, so unseen forms of a known stem are recognised. Two recurrent
layers read the window in either direction, attention weighs their states, and the text's score is that of
its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.llm.batches import slices
from revbridge.llm.recurrent import Adam, backward, by_row, forward, sigmoid
from revbridge.llm.words import Words, mix, scan_words

TRAIN_DOCS, EPOCHS, BATCH = 8000, 6, 128
LEAST_DOCS, DROPOUT = 5, 0.3
WINDOW, STRIDE, SIZE = 48, 36, 8
WORD_ROWS, RUN_ROWS, RUN_BYTES = 1 << 14, 1 << 16, 6
BLOCK, LANES = 20_000, 1024


def character_runs(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the runs of ``RUN_BYTES`` bytes at all places of each word, and where each word's runs start.

    A-Z are lower-cased, and the first run begins with a mark for the start of the word.
    """
    first = np.insert(np.cumsum(np.maximum(0, words.end[at] - words.start[at] + 2 - RUN_BYTES)), 0, 0)
    rows = np.empty(first[-1], np.int32)
    for low in range(0, len(rows), BLOCK):
        run = np.arange(low, min(low + BLOCK, len(rows)))
        word = np.searchsorted(first, run, "right") - 1
        place, total = words.start[at[word]] + run - first[word] - 1, np.zeros(len(run), np.uint64)
        for i in range(RUN_BYTES):
            chars = words.data[np.maximum(place + i, 0)].astype(np.uint64)
            chars = np.where((chars >= 65) & (chars <= 90), chars + np.uint64(32), chars)
            if i == 0:
                chars[run == first[word]] = 1
            total = total * np.uint64(257) + chars
        rows[run] = mix(total) % np.uint64(RUN_ROWS)
    return rows, first


class Batch:
    """The windows of some texts: which distinct word stands at each place, and what each word is made of."""

    def __init__(self, texts: pa.Array):
        words = scan_words(texts, lower=True)
        distinct, first, number = np.unique(words.hash, return_index=True, return_inverse=True)
        self.hash, self.number, self.of_text = distinct, number.ravel(), words.text_of
        self.runs, self.first_run = character_runs(words, first)
        counts = words.counts
        windows = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1) * (counts > 0)
        self.text = np.repeat(np.arange(len(counts)), windows)
        order = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.start = words.first[self.text] + order * STRIDE
        self.end = np.minimum(self.start + WINDOW, words.first[self.text + 1])

    def runs_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of all character runs of some distinct words, and which of these words each belongs to."""
        first, counts = self.first_run[words], self.first_run[words + 1] - self.first_run[words]
        place = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return self.runs[place], np.repeat(np.arange(len(words)), counts)

    def places(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (steps, windows), and which places hold a word."""
        steps = int((self.end[windows] - self.start[windows]).max(initial=1))
        at = self.start[windows] + np.arange(steps)[:, None]
        inside = at < self.end[windows]
        return self.number[np.where(inside, at, 0)], inside


class Network:
    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.1: rng.normal(0, scale, shape).astype(np.float32)
        self.arrays = {"word": normal(WORD_ROWS, 6 * SIZE, scale=0.02), "run": normal(RUN_ROWS, 6 * SIZE, scale=0.02), "ahead": normal(SIZE, 3 * SIZE, scale=0.3),
                       "back": normal(SIZE, 3 * SIZE, scale=0.3), "attention": normal(2 * SIZE), "output": normal(2 * SIZE, scale=0.5), "bias": np.array([-2.0], np.float32)}
        self.known = np.zeros(0, np.uint64)

    def choose_inputs(self, batch: Batch) -> None:
        """Words and character runs that enough texts have get a vector; all others are zero."""
        pairs = np.unique(batch.of_text * len(batch.hash) + batch.number)
        texts = np.bincount(pairs % max(1, len(batch.hash)), minlength=len(batch.hash))
        common = np.argsort(-texts, kind="stable")[:WORD_ROWS - 1]
        self.known = np.sort(batch.hash[common[texts[common] >= LEAST_DOCS]])
        runs = np.bincount(batch.runs, np.repeat(texts, np.diff(batch.first_run)), RUN_ROWS)
        self.arrays["run"][runs < LEAST_DOCS] = 0
        self.arrays["word"][0] = 0

    def word_rows(self, batch: Batch) -> np.ndarray:
        """The table row of each distinct word; 0 for words without a vector."""
        if not len(self.known):
            return np.zeros(len(batch.hash), np.int64)
        at = np.minimum(np.searchsorted(self.known, batch.hash), len(self.known) - 1)
        return np.where(self.known[at] == batch.hash, at + 1, 0)

    def inputs(self, batch: Batch, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Projected input of distinct words for both directions."""
        out = self.arrays["word"][rows[words]]
        runs, word = batch.runs_of(words)
        for low in range(0, len(runs), BLOCK):
            own = word[low:low + BLOCK]
            start = np.flatnonzero(np.diff(own, prepend=-1))
            out[own[start]] += np.add.reduceat(self.arrays["run"][runs[low:low + BLOCK]], start, axis=0)
        return out

    def read(self, batch: Batch, rows: np.ndarray, windows: np.ndarray, heard: np.ndarray) -> tuple[np.ndarray, ...]:
        """Inputs of windows, zero where not ``heard``; which places hold a word, and a heard one; distinct words and their places."""
        words, inside = batch.places(windows)
        distinct, number = np.unique(words, return_inverse=True)
        heard = inside & heard[:len(words)]
        return self.inputs(batch, rows, distinct)[number.reshape(words.shape)] * heard[:, :, None], inside, heard, distinct, number

    def pool(self, x: np.ndarray, inside: np.ndarray, learn: bool = False) -> tuple[np.ndarray, tuple | None]:
        """The raw score of each window of ``x`` (steps, windows, 6 x SIZE)."""
        a, keep = self.arrays, inside.astype(np.float32)
        start = np.zeros((x.shape[1], SIZE), np.float32)
        ahead, trace = forward(x[:, :, :3 * SIZE], keep, start, a["ahead"])
        # Read backwards, a window begins with its empty places; the state starts anew at its last word.
        before = np.concatenate([np.zeros((1, x.shape[1]), np.float32), keep[::-1][:-1]])
        back, trace_back = forward(x[::-1, :, 3 * SIZE:], before, start, a["back"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        weights = np.where(inside, states @ a["attention"] * 4, -1e9)
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = (states * weights[:, :, None]).sum(axis=0)
        return pooled @ a["output"] + a["bias"][0], (states, weights, pooled, keep, before, trace, trace_back) if learn else None

    def gradients(self, d_score: np.ndarray, kept: tuple) -> tuple[dict, np.ndarray]:
        states, weights, pooled, keep, before, trace, trace_back = kept
        a = self.arrays
        d_pooled = d_score[:, None] * a["output"]
        d_weights = (states * d_pooled).sum(axis=2)
        d_logit = 4 * weights * (d_weights - (weights * d_weights).sum(axis=0))
        d_states = weights[:, :, None] * d_pooled + d_logit[:, :, None] * a["attention"]
        d_ahead, ahead = backward(d_states[:, :, :SIZE], keep, trace, a["ahead"])
        d_back, back = backward(d_states[::-1, :, SIZE:], before, trace_back, a["back"])
        return {"output": pooled.T @ d_score, "bias": np.array([d_score.sum()]), "attention": np.einsum("twk,tw->k", states, d_logit), "ahead": ahead, "back": back}, np.concatenate([d_ahead, d_back[::-1]], axis=2)

    def train(self, texts: pa.Array, toxic: np.ndarray, seed: int = 11) -> None:
        """Learns from the most toxic window of each text.

        Each round scores all windows of all texts.
        """
        batch, rng, optimiser = Batch(texts), np.random.default_rng(seed), Adam(self.arrays, 0.01)
        windows = np.bincount(batch.text, minlength=len(texts))
        self.choose_inputs(batch)
        word_rows, trained = self.word_rows(batch), self.arrays["run"].any(axis=1)
        first, usable = np.cumsum(windows) - windows, np.flatnonzero(windows)
        for _ in range(EPOCHS):
            rng.shuffle(usable)
            for low in range(0, len(usable), BATCH):
                docs = usable[low:low + BATCH]
                taken = windows[docs]
                own = np.concatenate([np.arange(first[d], first[d] + windows[d]) for d in docs])
                doc = np.repeat(np.arange(len(docs)), taken)
                heard = rng.random((WINDOW, len(own)), np.float32) >= DROPOUT  # so that no single word decides
                score = np.concatenate([self.pool(*self.read(batch, word_rows, own[i:i + LANES], heard[:, i:i + LANES])[:2])[0] for i in range(0, len(own), LANES)])
                best = np.lexsort((score, doc))[np.cumsum(taken) - 1]
                x, inside, heard, distinct, number = self.read(batch, word_rows, own[best], heard[:, best])
                score, kept = self.pool(x, inside, learn=True)
                d_score = ((sigmoid(score) - toxic[docs]) / len(docs)).astype(np.float32)
                gradients, d_x = self.gradients(d_score, kept)
                d_x *= heard[:, :, None]
                rows, d_words = by_row(number.ravel(), d_x.reshape(-1, 6 * SIZE))
                own_rows, (runs, word) = word_rows[distinct[rows]], batch.runs_of(distinct[rows])
                if own_rows.any():
                    gradients["word"] = by_row(own_rows[own_rows > 0], d_words[own_rows > 0])
                used = trained[runs]
                if used.any():
                    gradients["run"] = by_row(runs[used], d_words[word[used]])
                optimiser.update(gradients)

    def score(self, texts: pa.Array, lanes: int = 2048) -> np.ndarray:
        """Probability of being toxic, for each whole text; an empty text has that of the bias alone."""
        batch = Batch(texts)
        rows, n = self.word_rows(batch), len(batch.hash)
        table = np.concatenate([self.inputs(batch, rows, np.arange(i, min(i + BLOCK, n))) for i in range(0, max(1, n), BLOCK)])
        best = np.full(len(texts), -np.inf)
        for low in range(0, len(batch.text), lanes):
            own = np.arange(low, min(low + lanes, len(batch.text)))
            words, inside = batch.places(own)
            np.maximum.at(best, batch.text[own], self.pool(table[words], inside)[0])
        return sigmoid(np.where(np.isfinite(best), best, float(self.arrays["bias"][0])))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability of being toxic from 0 to 1, for every whole text of ``docs``.

    ``labels`` has ``key`` and ``toxic`` (0 or 1). The driver learns from the texts of at most ``TRAIN_DOCS`` of its
    rows, chosen by a hash of the key; only these texts are fetched. Rows without a label or a text are left out; without
    any, all texts get nearly the same score. Null counts as an empty text. Repeated rows and null keys are scored
    like others; other columns are ignored.
    """
    known = labels.where("toxic is not null").select(key, F.col("toxic").cast("float").alias("toxic"))
    chosen = known.orderBy(F.xxhash64(key), key).limit(TRAIN_DOCS)
    texts = docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), key).orderBy(F.xxhash64(key), "text").toArrow()
    network = Network()
    network.train(sample["text"].combine_chunks(), sample["toxic"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=8 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.score(batch.column(1)).astype(np.float64))], [key, "score"])

    return docs.select(key, text).mapInArrow(score, docs.select(key).schema.add("score", "double"))
