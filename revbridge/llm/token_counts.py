"""Token counts of whole texts without merging the pieces that are tokens themselves."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from revbridge.llm.pieces import SPACES, WITH_SPACES, Memo, piece_merger, plain_check


SPACE_RUNS = [" " + s for s in SPACES]


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Vocabulary strings that are one piece and encode, alone, as one token: proven by encoding each."""
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in set(texts) if WITH_SPACES.fullmatch(t)]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {t: 1 for t, e in zip(texts, encoded, strict=True) if len(e.ids) == 1}


class TokenCounter:
    """Counts tokens as the tokenizer would, for tokenizers that split like ``pieces.WITH_SPACES``."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.is_plain = plain_check(self.tokenizer)
        merge = piece_merger(self.tokenizer)
        self.pieces = Memo(lambda piece: len(merge(piece)), whole_tokens(self.tokenizer))
        self.spaced = Memo(lambda word: self._split(" " + word))

    def _split(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, WITH_SPACES.findall(text)))

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.is_plain(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if text[-1] == " " or any(s in text for s in SPACE_RUNS):
            return self._split(text)
        first, *words = text.split(" ")  # a space before a word belongs to the word's first piece
        return self._split(first) + sum(map(self.spaced.__getitem__, words))


@lru_cache(maxsize=1)
def counter(definition: str) -> TokenCounter:
    """The task's counter, kept while its Python process lives."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text, without begin or end tokens.

    ``tokenizer_file`` holds a byte-level tokenizer definition; the driver reads it and tasks receive its
    content. Null and empty texts have 0 bytes and tokens; repeated rows and null keys are kept, one result
    row for each input row; other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(definition)
        for batch in batches:
            texts = batch.column(1)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = pa.array((tokens(t.as_py()) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], [key, "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema[key], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select(key, text).mapInArrow(count, schema)
