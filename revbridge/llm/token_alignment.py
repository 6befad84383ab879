"""Aligning the tokens of two tokenizers over the same texts.

Where a token of either tokenizer ends at the same byte, the text can be cut; between two cuts lies a group of
tokens, and every token of one side is linked with every token of the other. The cuts of all texts of a batch
are found together: a state vector holds, for every text, how many tokens of either side have been passed, and
each step moves the side that lags behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from revbridge.llm.batches import slices
from revbridge.llm.pieces import plain_check
from revbridge.llm.rows import Rows
from revbridge.llm.storage import store
from revbridge.llm.token_counts import SPACE_RUNS

#: A text is read from a new place every so many bytes, so that long texts take no more steps than short ones.
LANE_BYTES = 1024
#: Pairs of ids whose counts every task may hold; rarer pairs are looked up by a join.
LOOKUP_PAIRS = 500_000
#: Tokens of known words and texts that a task keeps before it starts anew.
KNOWN_TOKENS = 3_000_000
#: New words that are encoded in one call.
RUN_WORDS = 500
#: Bytes of text that are aligned together.
SLICE_BYTES = 2 << 20


def bytes_of_symbols() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for."""
    samples = map(chr, chain(range(0x800), range(0x800, 0xD800, 0x800), range(0xE000, 0x110000, 0x800)))
    split = ByteLevel(add_prefix_space=False, use_regex=False)
    return {symbol: byte for c in samples for symbol, byte in zip(split.pre_tokenize_str(c)[0][0], c.encode())}


class Encoder:
    """Token ids of texts and the bytes that each id stands for, for a byte-level and a sentence-piece tokenizer.

    No token runs from one word into the space before the next one. So where every space of a text stands alone
    before a word, its words are encoded once and looked up; other texts are encoded whole.
    """

    def __init__(self, level: str, pieces: bytes):
        self.level = Tokenizer.from_str(level)
        self.level.no_truncation()
        self.level.no_padding()
        self.level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        symbols = bytes_of_symbols()
        entries = map(self.level.id_to_token, range(self.level.get_vocab_size()))
        self.bytes_a = [bytes(symbols.get(s, 0) for s in entry or "") for entry in entries]
        self.bytes_b = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.length_a, self.length_b = (np.array([len(b) for b in table]) for table in (self.bytes_a, self.bytes_b))
        self.width = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.width)]
        self.is_plain = plain_check(self.level)
        self.by_words = not any(b" " in b.lstrip(b" ") for b in self.bytes_b)
        self._forget()

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        empty = Rows(np.zeros(0, np.int32), np.zeros(1, np.int64))
        self.known, self.a, self.b, self.spelt = {}, empty, empty, np.zeros(0, bool)

    def _learn(self, runs: list[list[str]]) -> None:
        """Encode each run of words, or a single text, after a space, and tell its parts apart by their bytes."""
        joined = [" ".join(run) for run in runs]
        a = [e.ids for e in self.level.encode_batch_fast([" " + t for t in joined], add_special_tokens=False)]
        b = self.pieces.encode(joined, num_threads=1)
        spell = lambda table, ids: b"".join(map(table.__getitem__, ids))
        spelt = [spell(self.bytes_a, x) == b" " + t.encode() == spell(self.bytes_b, y) for t, x, y in zip(joined, a, b)]
        again = [[part] for run, good in zip(runs, spelt) if not good and len(run) > 1 for part in run]
        parts = [(part, good) for run, good in zip(runs, spelt) if good or len(run) == 1 for part in run]
        ends = np.cumsum([good and len(part.encode()) + 1 for part, good in parts])
        for name, length, ids in (("a", self.length_a, a), ("b", self.length_b, b)):
            ids = np.fromiter(chain.from_iterable(i for i, good in zip(ids, spelt) if good), np.int32)
            rows = Rows(ids, np.append(0, np.searchsorted(np.cumsum(length[ids]), ends, "right")))
            setattr(self, name, getattr(self, name).then(rows))
        self.known.update(zip((part for part, _ in parts), range(len(self.known), len(self.known) + len(parts))))
        self.spelt = np.append(self.spelt, [good for _, good in parts])
        if again:
            self._learn(again)

    def _in_words(self, text: str) -> bool:
        return bool(text) and self.by_words and text[0] != " " != text[-1] and self.is_plain(text) and not any(s in text for s in SPACE_RUNS)

    def __call__(self, texts: list[str]) -> tuple[Rows, Rows]:
        """Ids of whole texts by either tokenizer; none for texts that are empty or that either one changes."""
        if len(self.a.values) > KNOWN_TOKENS:
            self._forget()
        words = [self._in_words(t) for t in texts]
        parts = [t.split(" ") if split else [t] if t else [] for t, split in zip(texts, words)]
        new = sorted(set(chain.from_iterable(p for p, split in zip(parts, words) if split)).difference(self.known))
        whole = {t for t, split in zip(texts, words) if t and not split}.difference(self.known, new)
        if new or whole:
            self._learn([new[i:i + RUN_WORDS] for i in range(0, len(new), RUN_WORDS)] + [[t] for t in sorted(whole)])
        number = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        changed = np.bincount(text[~self.spelt[number]], minlength=len(texts)) > 0
        number, text = number[~changed[text]], text[~changed[text]]
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        a, b = self.a.take(number), self.b.take(number)
        return Rows(a.values.astype(np.int64), a.first[bounds]), Rows(b.values.astype(np.int64), b.first[bounds])


@lru_cache(maxsize=1)
def encoder(level: str, pieces: bytes) -> Encoder:
    """The task's encoder, kept while its Python process lives."""
    return Encoder(level, pieces)


def groups(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows ``(a, a_end, b, b_end)``: the token ranges between neighbouring cuts, in order.

    ``ends_a`` and ``ends_b`` start with 0 and hold the byte at which each token ends, over all texts of a batch
    joined together. ``starts`` are the bytes at which reading begins, the starts of all texts among them. A
    reader's first cut is where it begins to count, and the first cut at or beyond the next start is its last, so
    neighbours meet at the same cut wherever the starts lie.
    """
    i, j = np.searchsorted(ends_a, starts), np.searchsorted(ends_b, starts)
    from_i, from_j, stop = np.full(len(starts), -1), np.full(len(starts), -1), np.append(starts[1:], ends_a[-1])
    found = [np.zeros((4, 0), np.int64)]
    while len(i):
        at_a, at_b = ends_a[i], ends_b[j]
        cut = np.flatnonzero(at_a == at_b)
        closed = cut[from_i[cut] >= 0]
        found.append(np.stack([from_i[closed], i[closed], from_j[closed], j[closed]]))
        from_i[cut], from_j[cut] = i[cut], j[cut]
        i += at_a <= at_b
        j += at_b <= at_a
        done = cut[at_a[cut] >= stop[cut]]
        if len(done):
            i, j, from_i, from_j, stop = (np.delete(part, done) for part in (i, j, from_i, from_j, stop))
    found = np.concatenate(found, axis=1)
    return found[:, np.argsort(found[0])].T


def links(group: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, text_a: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(text, pair of ids)`` that share a group, and how often; a pair is ``a * width + b``.

    Small groups are written out; in large ones equal ids are counted first.
    """
    size_a, size_b = group[:, 1] - group[:, 0], group[:, 3] - group[:, 2]
    small = size_a * size_b <= 64
    few, many = group[small], group[~small]
    product, columns = (size_a * size_b)[small], size_b[small]
    place = np.arange(product.sum()) - np.repeat(np.cumsum(product) - product, product)
    a = np.repeat(few[:, 0], product) + place // np.repeat(columns, product)
    b = np.repeat(few[:, 2], product) + place % np.repeat(columns, product)
    keys, times = np.unique(text_a[a] * width ** 2 + ids_a[a] * width + ids_b[b], return_counts=True)
    if len(many):
        keys, times = [keys], [times]
        for first, last, first_b, last_b in many:
            own_a, often_a = np.unique(ids_a[first:last], return_counts=True)
            own_b, often_b = np.unique(ids_b[first_b:last_b], return_counts=True)
            keys.append(text_a[first] * width ** 2 + np.add.outer(own_a * width, own_b).ravel())
            times.append(np.multiply.outer(often_a, often_b).ravel())
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        times = np.bincount(place, np.concatenate(times)).astype(np.int64)
    return keys // width ** 2, keys % width ** 2, times


def align(encode: Encoder, texts: list[str]) -> dict[str, pa.Array]:
    """The columns that ``align_tokens`` adds, for a batch of texts."""
    a, b = encode(texts)
    (ids_a, first_a), (ids_b, first_b) = (a.values, a.first), (b.values, b.first)
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    ends_a, ends_b = (np.append(0, np.cumsum(length[ids])) for length, ids in ((encode.length_a, ids_a), (encode.length_b, ids_b)))
    total = ends_a[-1]
    starts = np.unique(np.concatenate([ends_a[first_a[:-1]], np.arange(0, total, LANE_BYTES)]))
    group = groups(ends_a, ends_b, starts[starts < total])

    text_a = np.repeat(np.arange(len(texts)), n_a)
    n_groups = np.bincount(text_a[group[:, 0]], minlength=len(texts))
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, text_a[group[:, 0]], (group[:, 1] - group[:, 0]) * (group[:, 3] - group[:, 2]))
    text, pairs, times = links(group, ids_a, ids_b, text_a, encode.width)
    bounds = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())

    # Both sides in one row, group by group: each id with the sign that follows it.
    row = np.empty(len(ids_a) + len(ids_b), np.int64)
    mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    mark_a[group[:, 1] - 1], mark_b[group[:, 3] - 1] = encode.width, 2 * encode.width
    row[np.arange(len(ids_a)) + np.repeat(group[:, 2], group[:, 1] - group[:, 0])] = ids_a + mark_a
    row[np.arange(len(ids_b)) + np.repeat(group[:, 1], group[:, 3] - group[:, 2])] = ids_b + mark_b
    ends = first_a + first_b
    written = ["".join(map(encode.written.__getitem__, row[i:j].tolist()))[:-1] for i, j in zip(ends, ends[1:])]
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups, pa.int64()), "n_links": pa.array(n_links),
        "groups": pa.array(written, pa.string()),
        "pairs": pa.ListArray.from_arrays(bounds, pa.array(pairs)), "times": pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32())),
    }


def align_tokens(docs: DataFrame, level_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every row's whole text by two tokenizers, and which of them belong together.

    ``level_file`` defines a byte-level tokenizer (A), which reads a space and the text, ``piece_file`` a
    sentence-piece model (B), which adds that space itself. The driver reads both files; tasks receive their content.

    Returns ``key``; the numbers of tokens, groups and links; ``groups`` as ``a1,a2|b1;a3|b2,b3`` with the ids of A
    and B; and the distinct linked ids as ``pairs`` (``pair_width`` times A's id, plus B's) with the ``times`` each
    occurs. Null and empty texts, and those that either tokenizer changes, have no tokens: zeros and an empty text.
    Repeated rows and null keys are kept; other columns are ignored.
    """
    level, pieces = Path(level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(level, pieces)
        for batch in slices(batches, limit=SLICE_BYTES):
            found = align(encode, [t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.values()], [key, *found])

    schema = T.StructType([docs.schema[key], *T._parse_datatype_string(
        "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>").fields])
    return docs.select(key, text).mapInArrow(run, schema)


def pair_width(level_file: str, piece_file: str) -> int:
    """What A's id is multiplied by in a pair: the larger vocabulary's size."""
    return max(Tokenizer.from_file(level_file).get_vocab_size(), SentencePieceProcessor(model_file=piece_file).get_piece_size())


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``(pair, documents, best)``: how many rows hold each pair linked, and whether no pair of its A id has more."""
    counts = store(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    highest = counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("documents").alias("highest"))
    return counts.withColumn("a", F.expr(f"pair div {width}")).join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def least_count(counts: DataFrame, limit: int) -> int:
    """The smallest power of two such that at most ``limit`` pairs are in as many documents or more."""
    sizes = dict(counts.groupBy(F.floor(F.log2("documents")).cast("int").alias("power")).count().collect())
    least, held = 1 << 62, 0
    for power in sorted(sizes, reverse=True):
        held += sizes[power]
        if held > limit:
            return least
        least = 1 << power
    return 1


def link_strength(aligned: DataFrame, width: int, lookup: int = LOOKUP_PAIRS) -> DataFrame:
    """``aligned`` rows with ``n_best`` and ``count_sum`` over their links, in place of the pairs.

    A pair's count is the number of rows that hold it. ``n_best`` are the links whose pair no other pair of the same
    A id exceeds, ``count_sum`` adds up the counts of all links. The ``lookup`` most frequent pairs are sent to all
    tasks; only links of rarer ones are shuffled.
    """
    rows = store(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = store(pair_counts(rows, width), "pairs")
    least = least_count(counts, lookup)
    frequent, rare = F.broadcast(counts.where(F.col("documents") >= least)), counts.where(F.col("documents") < least)
    single = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*").withColumnRenamed("pairs", "pair")
    joined = single.join(frequent, "pair")
    if least > 1:
        joined = joined.unionByName(single.join(frequent, "pair", "left_anti").join(rare, "pair"))
    sums = joined.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    kept = [c for c in rows.columns if c not in ("row", "pairs", "times")]
    return rows.select("row", *kept).join(sums, "row", "left").select(*kept, zero("n_best"), zero("count_sum"))
