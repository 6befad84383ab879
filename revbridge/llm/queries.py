"""The corpus jobs over a folder of tables: each takes ``(spark, location)`` and returns a DataFrame.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` marks some of them
as toxic; ``embeddings`` has ``vec_id`` and ``embedding``. Tokenizer files are read from the folder in the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm import language_model, lexical_search, mixing, near_duplicates, packing, personal_data, quality_rules, repeated_passages, token_alignment, token_counts, toxicity, vector_search

CONTEXT_TOKENS = 512
MIN_WORDS = 50


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fails_base_rules() -> Column:
    """Over the measures of a text: too few words, or over half of them in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Measures of every document and whether to keep it, by fixed rules and the modelled quality."""
    measured = quality_rules.measure(table(spark, location, "documents").select("doc_id", "text"))
    judged = quality_rules.judge(measured.select(F.struct("document.doc_id").alias("document"), "measures"))
    flat = judged.select("document.doc_id", "measures.*", "quality").withColumn("base_failed", fails_base_rules())
    return flat.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Documents repeated or left out so that source shares follow the square root of source sizes."""
    docs = table(spark, location, "documents")
    return mixing.mix_sources(docs, mixing.flattened_weights(docs)).select("document.*", "copy")


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counts = token_counts.count_tokens(table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 4096 tokens."""
    return packing.pack_documents(table(spark, location, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's group of near duplicates by two-word shingles, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(table(spark, location, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = table(spark, location, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Every document's words that don't repeat 13 or more words of an earlier one, as a checksum."""
    kept = repeated_passages.remove_repeats(table(spark, location, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(parts: int) -> Column:
    """One of ``parts`` parts of the documents, by a checksum of the id; never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def document_likelihood(spark: SparkSession, location: str) -> DataFrame:
    """Log10 probability of every document under a recurrent language model and under word frequencies."""
    docs = table(spark, location, "documents")
    scored = language_model.score_documents(docs, docs.where(~held_out(10)))
    return scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Probability of every document being toxic, learned from four fifths of the labelled ones."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, table(spark, location, "labels").where(~held_out(5)))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all places as ``kind:start:end``."""
    found = personal_data.find_personal_data(table(spark, location, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda n: F.size(F.filter("entities", lambda s: s["kind"] == n)).cast("long")
    counts = [count(n).alias(f"n_{kind}") for n, kind in enumerate(personal_data.PATTERNS)]
    return found.select("document.doc_id", *counts, F.sha2(listed("entities"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def aligned_tokenizers(spark: SparkSession, location: str) -> DataFrame:
    """Every document's tokens by two tokenizers: common groups, links, and how usual these links are in the corpus."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(table(spark, location, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    strength = token_alignment.link_strength(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), token_alignment.pair_width(*files))
    return strength.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_matches(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by weighted common terms."""
    return lexical_search.rank_documents(table(spark, location, "documents"), table(spark, location, "benchmark"))
