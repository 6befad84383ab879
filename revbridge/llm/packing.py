"""Packing tokenised documents into sequences of a fixed length, by best-two-fit.

Documents become pieces of at most ``capacity`` tokens. Sequences are filled greedily, always with the
longest piece that fits; then, where a gap remains, the sequence's smallest piece is exchanged for two
unpacked pieces that together fill the widened gap better.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from revbridge.llm.pieces import WITHOUT_SPACES, Memo, piece_merger, plain_check
from revbridge.llm.storage import store

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 20_000
PIECE = "piece int, start long, length long, ids_crc32 long"


class IdEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers, for lower-casing word tokenizers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.is_plain = plain_check(self.tokenizer)
        merge = piece_merger(self.tokenizer)
        self.pieces = Memo(lambda piece: self._bytes(merge(piece)))
        self.words = Memo(lambda word: b"".join(map(self.pieces.__getitem__, WITHOUT_SPACES.findall(word))))

    @staticmethod
    def _bytes(ids) -> bytes:
        return np.fromiter(ids, "<u4").tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.is_plain(text):
            return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.words.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def encoder(definition: str) -> IdEncoder:
    """The task's encoder, kept while its Python process lives."""
    return IdEncoder(definition)


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's whole text as token ids plus ``end_id``, cut into pieces only where longer than ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids_crc32``, a checksum of the piece's ids. Null and empty texts are a piece of one id.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end, size = encoder(definition), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            row, start, length, crc = [], [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = ids_of(value.as_py()) + end
                for at in range(0, len(ids), size):
                    piece = ids[at:at + size]
                    row.append(i)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
            start = np.array(start, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array((start // capacity).astype(np.int32)),
                 pa.array(start), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                [key, "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL(PIECE)])
    return docs.select(key, text).mapInArrow(cut, schema)


class Stock:
    """Unpacked pieces by length; finds the longest that fits a gap."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(lengths, kind="stable")
        self.sizes, first = np.unique(lengths[order], return_index=True)
        self.rows = {int(s): list(r) for s, r in zip(self.sizes, np.split(order, first[1:]), strict=True)}
        self.sizes = [int(s) for s in self.sizes]

    def longest(self, gap: int) -> int:
        """The largest length in stock up to ``gap``; 0 if none."""
        i = bisect_right(self.sizes, gap)
        return self.sizes[i - 1] if i else 0

    def take(self, size: int) -> int:
        rows = self.rows[size]
        row = rows.pop()
        if not rows:
            del self.rows[size]
            self.sizes.remove(size)
        return row

    def put(self, size: int, row: int) -> None:
        if size not in self.rows:
            self.rows[size] = []
            self.sizes.insert(bisect_right(self.sizes, size), size)
        self.rows[size].append(row)

    def best_two(self, gap: int, least: int) -> tuple[int, int] | None:
        """Two lengths in stock whose sum is the largest up to ``gap``, if above ``least``."""
        best, found = least, None
        low, high = 0, bisect_right(self.sizes, gap) - 1
        while low <= high and best < gap:
            a, b = self.sizes[low], self.sizes[high]
            if a + b > gap:
                high -= 1
            else:
                if a + b > best and (a != b or len(self.rows[a]) > 1):
                    best, found = a + b, (a, b)
                low += 1
        return found


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset in it for each length; every length is between 1 and ``capacity``."""
    stock, sequence = Stock(lengths), np.zeros(len(lengths), np.int64)
    offset, number = np.zeros(len(lengths), np.int64), 0
    while stock.sizes:
        held, gap = [], capacity
        while size := stock.longest(gap):
            held.append((size, stock.take(size)))
            gap -= size
        if gap and stock.sizes:
            size, row = held[-1]  # filled from long to short, so the last is the smallest
            if two := stock.best_two(gap + size, size):
                held[-1:] = [(s, stock.take(s)) for s in two]
                stock.put(size, row)
        at = 0
        for size, row in held:
            sequence[row], offset[row] = number, at
            at += size
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   key: str = "doc_id", text: str = "text", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign every piece of every document to a sequence of at most ``capacity`` tokens.

    Returns the columns of ``document_pieces`` with ``sequence_id`` and ``offset``, the piece's place,
    without gaps from 0. Pieces are dealt at random into groups of about ``group_pieces``, each packed by
    one task, so a task's memory doesn't grow with the corpus, and each group leaves about one sequence
    partly filled. Repeated rows and null keys are packed like others; an empty table gives no rows.
    """
    pieces = store(document_pieces(docs, tokenizer_file, capacity, end_id, key, text), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = pd.concat([pd.DataFrame(columns=["length"]), *frames])
        if len(group):
            sequence, group["offset"] = pack(group["length"].to_numpy(np.int64), capacity)
            group["sequence_id"] = (group.pop("group").to_numpy(np.int64) << 32) + sequence
            yield group[[key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.repartition(groups).withColumn("group", F.spark_partition_id()).mapInPandas(fill, schema)
