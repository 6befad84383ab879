"""Removal of passages that repeat an earlier document, by suffix automata of reference shards.

An automaton of the documents seen so far gives, for every word of the next one, the length of the longest
run of words ending there that occurred before. Runs of at least ``least`` words are removed.

A corpus has no automaton that fits a task, so it is cut into shards by content. Every window of ``least``
words has an anchor: the five words in it with the smallest hash. Equal windows have equal anchors, so each
anchor's surroundings are matched in the shard of that anchor alone, and no shard has to be sent to every
task. Anchors that occur in one document only are dropped before any text moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.llm.batches import slices
from revbridge.llm.storage import store
from revbridge.llm.words import Words, scan_words, windows

ANCHOR_WORDS = 5
WORD_BYTES = 5


class SuffixAutomaton:
    """Accepts every run of words of the texts added to it."""

    def __init__(self):
        self.next, self.link, self.length = [{}], [-1], [0]

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest accepted run that ends there."""
        state, n, out = 0, 0, []
        following, link, length = self.next, self.link, self.length
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                n = length[state]
            if word in following[state]:
                state = following[state][word]
                n += 1
            out.append(n)
        return out

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word: bytes) -> int:
        following, link, length = self.next, self.link, self.length
        if word in following[last]:
            old = following[last][word]
            return old if length[old] == length[last] + 1 else self._clone(last, word, old)
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        while last != -1 and word not in following[last]:
            following[last][word] = new
            last = link[last]
        if last != -1:
            old = following[last][word]
            link[new] = old if length[old] == length[last] + 1 else self._clone(last, word, old)
        return new

    def _clone(self, last: int, word: bytes, old: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[old]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[old])
        self.link[old] = copy
        while last != -1 and self.next[last].get(word) == old:
            self.next[last][word] = copy
            last = self.link[last]
        return copy


def anchored_runs(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows of ``least`` words with one anchor: its hash, the first word, and how many."""
    hashes, starts = windows(words, ANCHOR_WORDS)
    text = words.text_of
    full = np.zeros(len(words.hash), np.uint64)
    full[starts] = hashes
    first = np.flatnonzero(text[:len(text) - least + 1] == text[least - 1:]) if len(text) >= least else np.zeros(0, int)
    best, at = full[first], first.copy()
    for i in range(1, least - ANCHOR_WORDS + 1):
        other = full[first + i]
        less = other < best
        best, at = np.where(less, other, best), np.where(less, first + i, at)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    return best[new], first[new], np.diff(new, append=len(at))


def find_anchors(docs: DataFrame, least: int) -> DataFrame:
    """``(anchor, id, start, n)``: each run of ``anchored_runs``, with word numbers within its document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = scan_words(batch.column(1))
            anchor, first, n = anchored_runs(words, least)
            text = words.text_of[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), batch.column(0).take(pa.array(text)), pa.array((first - words.first[text]).astype(np.int32)), pa.array(n.astype(np.int32))],
                ["anchor", "id", "start", "n"])

    return docs.mapInArrow(find, "anchor long, id long, start int, n int")


def surroundings(docs: DataFrame, least: int) -> DataFrame:
    """``(anchor, id, start, words)`` for the runs listed in each row ``(id, text, runs)``; words as short hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, runs = scan_words(batch.column(1)), batch.column(2)
            short = np.ascontiguousarray(words.hash.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]).tobytes()
            flat, text = runs.flatten(), np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            start, n = flat.field("start").to_numpy(), flat.field("n").to_numpy()
            low = (words.first[text] + start) * WORD_BYTES
            high = low + (n + least - 1) * WORD_BYTES
            pieces = pa.array([short[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([flat.field("anchor"), batch.column(0).take(pa.array(text)), flat.field("start"), pieces], ["anchor", "id", "start", "words"])

    return docs.mapInArrow(cut, "anchor long, id long, start int, words binary")


def match_shards(pieces: DataFrame, least: int) -> DataFrame:
    """``(id, start, n)``: runs of words of a document that an earlier one has too, matched shard by shard."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = document = automaton = None
        waiting, seen = [], set()
        for batch in batches:
            out = []
            for key, id_, start, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != anchor:
                    anchor, automaton, seen, waiting, document = key, SuffixAutomaton(), set(), [], id_
                elif id_ != document:  # only earlier documents count
                    for old, words in waiting:
                        seen.add(old)
                        automaton.add(words)
                    waiting, document = [], id_
                size = len(piece) // WORD_BYTES
                if piece in seen:
                    out.append((id_, start, size))
                    continue
                words = [piece[i:i + WORD_BYTES] for i in range(0, len(piece), WORD_BYTES)]
                for end, n in enumerate(automaton.matches(words), 1):
                    if n >= least:
                        out.append((id_, start + end - n, n))
                waiting.append((piece, words))
            columns = list(zip(*out, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["id", "start", "n"])

    return pieces.repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(match, "id long, start int, n int")


def remove_repeats(docs: DataFrame, least: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the runs of ``least`` or more words that also occur in one with a smaller key.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces.
    Runs are judged on the documents as given, not on what is left of them, and repeats within one document
    stay. ``key`` is a whole number, once each; rows with a null key are left out. Null and blank texts have
    no words; texts shorter than ``least`` words stay whole. Other columns are ignored.
    """
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    anchors = store(find_anchors(named, least), "anchors")
    repeated = store(anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor"), "repeated")
    runs = anchors.join(repeated, "anchor").groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs"))
    runs = store(runs, "runs")
    pieces = store(surroundings(named.join(runs, "id").select("id", "text", "runs"), least), "pieces")
    spans = match_shards(pieces, least).groupBy("id").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    spans = store(spans, "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = scan_words(batch.column(1))
            drop = np.zeros(len(words.hash) + 1, np.int64)
            spans = batch.column(2)
            flat, text = spans.flatten(), np.repeat(np.arange(len(spans)), np.nan_to_num(spans.value_lengths().fill_null(0).to_numpy()))
            start = words.first[text] + flat.field("start").to_numpy()
            np.add.at(drop, start, 1)
            np.add.at(drop, start + flat.field("n").to_numpy(), -1)
            keep = np.cumsum(drop)[:-1] == 0
            kept, raw = [], words.data.tobytes()
            for i in range(len(batch)):
                own = np.flatnonzero(keep[words.first[i]:words.first[i + 1]]) + words.first[i]
                kept.append(b" ".join([raw[a:b] for a, b in zip(words.start[own].tolist(), words.end[own].tolist(), strict=True)]).decode())
            removed = words.counts - np.add.reduceat(np.append(keep, False).astype(np.int64), words.first)[:-1] * (words.counts > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts), pa.array(removed), pa.array(kept, pa.string())], [key, "n_words", "n_removed", "kept"])

    return named.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(remove, f"`{key}` long, n_words long, n_removed long, kept string")
