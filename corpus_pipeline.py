"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, location)`` and returns the documents it keeps, with their columns; the last
returns the packed sequences. ``location`` is the folder of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm import mixing, near_duplicates, packing, personal_data, quality_rules
from revbridge.llm.queries import fails_base_rules, table, tokenizer_file
from revbridge.llm.storage import store


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the fixed rules and are more likely good than bad. Null texts go: they have no words."""
    judged = quality_rules.judge(quality_rules.measure(docs)).select("document", "quality", "measures.*")
    return judged.where(~fails_base_rules() & (F.col("quality") >= 0.5)).select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One row, that of the smallest id, of each group of near duplicates by five-word shingles.

    Rows are told apart by a key of their own, since ids can be missing or repeated.
    """
    rows = store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    groups = near_duplicates.near_duplicate_groups(rows.select("row", "document.text"), key="row")
    order = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row")
    first = rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced by their kind."""
    found = personal_data.find_personal_data(docs)
    clean = F.when(F.size("spans") == 0, F.col("document.text")).otherwise(personal_data.masked(F.col("text"), F.col("spans")))
    changed = found.select("document", clean.alias("clean"))
    return changed.select(F.col("document").withField("text", F.col("clean")).withField("n_chars", F.length("clean").cast("long")).alias("document")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents repeated or left out so that source shares follow the square root of source sizes."""
    return mixing.mix_sources(docs, mixing.flattened_weights(docs)).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Applies all stages to the table ``documents``, each to the stored result of the one before."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, location), name)
    return docs
