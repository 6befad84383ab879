"""Personal data in whole texts, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A term can reveal such an entity even
where the entity itself is masked, if the two keep occurring together. How much a term says about an entity
is their pointwise mutual information over the corpus; a term that yields most of the entity's own
information is masked beside it.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbridge.llm.storage import store

KINDS = ["email", "ip", "card", "phone", "term"]
#: Matches can't begin inside a run of the characters they begin with, which keeps the search linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to match at all.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
SPACE = "[\\x20\\x09-\\x0D]+"
LEAST_CONTEXTS, DISCLOSURE = 3, 0.8


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits' checksum, doubling every second one from the right, is a multiple of ten."""
    places = F.sequence(F.lit(1), F.length(number))
    digit = lambda i: F.substr(number, F.length(number) - i + 1, F.lit(1)).cast("int")
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(places, F.lit(0), lambda total, i: total + F.when(i % 2 == 0, double(digit(i))).otherwise(digit(i))) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return passes_luhn(digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def places(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as ``(start, end, match)``, in characters, the end exclusive.

    The text is what lies between the matches and the matches in turn, so their lengths add up to positions.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("between"), found.alias("found")), lambda p: p["found"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def entities_of(kind: str) -> Column:
    """Valid matches of one pattern in the column ``text`` as ``(start, kind, end, match)``."""
    pattern, number = PATTERNS[kind], KINDS.index(kind)
    possible = F.contains("text", F.lit(HINTS[kind])) & F.col("text").rlike(pattern)
    valid = F.filter(places(F.col("text"), pattern), lambda s: is_valid(kind, s["match"]))
    named = F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"), s["match"].alias("match")))
    return F.when(possible, named).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>"))


def find_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(document, text, entities)``: each row as a struct, its text, and spans ``(start, kind, end, match)`` in order.

    ``kind`` numbers the patterns. Null counts as an empty text.
    """
    value = docs.select(F.struct("*").alias("document"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return value.select("document", "text", F.sort_array(F.concat(*map(entities_of, PATTERNS))).alias("entities"))


def words_of(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(text), SPACE), ""))


def revealing_terms(found: DataFrame, least: int = LEAST_CONTEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """``(entity, term)``: terms that yield at least ``disclosure`` of an entity's information.

    ``found`` are the rows of ``find_entities``. A term and an entity occur together in a context, a line
    that holds both; equal lines count once, so copies are no evidence, and ``least`` contexts are needed.
    The entity's information is -log p(entity), the pair's log p(entity | term) / p(entity), with p(entity) its
    contexts over all distinct lines, and p(entity | term) those with the term over all distinct lines with it.
    """
    lines = found.where(F.size("entities") > 0).select(F.explode(F.array_distinct(F.transform("entities", lambda e: e["match"]))).alias("entity"), F.split("text", "\n").alias("lines"))
    contexts = lines.select("entity", F.explode(F.filter("lines", lambda line: F.contains(line, F.col("entity")))).alias("line")).distinct()
    contexts = store(contexts, "contexts")
    entities = contexts.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= least)
    together = contexts.join(entities, "entity").select("entity", "n_entity", F.explode(words_of(F.col("line"))).alias("term"))
    together = together.where(~F.contains("term", F.lower("entity"))).groupBy("entity", "n_entity", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= least)
    together = store(together, "together")
    distinct = found.select(F.explode(F.split("text", "\n")).alias("line")).distinct()
    # The empty term, which no line has of its own, counts all lines.
    everywhere = distinct.select(F.explode(F.array_append(words_of(F.col("line")), F.lit(""))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    everywhere = store(everywhere, "everywhere")
    total = F.lit(float(max(2, everywhere.where("term = ''").agg(F.sum("n_term")).first()[0] or 0)))
    information = F.log(total / F.col("n_entity"))
    shared = F.log(F.col("n_both") / F.col("n_term") * total / F.col("n_entity"))
    return together.join(everywhere, "term").where(shared >= disclosure * information).select("entity", "term")


def add_terms(found: DataFrame, terms: DataFrame) -> DataFrame:
    """``found`` with ``spans``: the entities, and revealing terms wherever they stand in a text with their entity."""
    terms = store(terms, "terms")
    keyed = found.withColumn("row", F.when(F.size("entities") > 0, F.xxhash64("text")))
    own = keyed.where("row is not null").select("row", F.explode("entities.match").alias("entity")).distinct()
    own = own.join(terms, "entity").groupBy("row").agg(F.collect_set("term").alias("terms"))
    joined = keyed.join(store(own, "own"), "row", "left")
    word = "[^\\x20\\x09-\\x0D]+"
    spans = F.transform(F.filter(places(F.col("text"), word), lambda s: F.array_contains("terms", F.lower(s["match"]))),
                        lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), s["end"].alias("end"), s["match"].alias("match")))
    return joined.select("document", "text", "entities", F.when(F.col("terms").isNull(), F.col("entities")).otherwise(F.sort_array(F.concat("entities", spans))).alias("spans"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(document, text, entities, spans)`` for every row of ``docs``, whatever its columns are called.

    ``entities`` are the patterns' matches, ``spans`` those and the revealing terms, in order of their start.
    Null counts as an empty text; rows without personal data have empty lists; repeated rows each keep theirs.
    """
    found = find_entities(docs, text)
    return add_terms(found, revealing_terms(found.select("text", "entities")))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced as one, by their first in ``KINDS``."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    closed = lambda done: F.concat(done["out"], F.coalesce(F.get(names, done["kind"]), F.lit("")))
    state = lambda at, kind, out: F.struct(at.alias("at"), kind.alias("kind"), out.alias("out"))

    def add(done: Column, s: Column) -> Column:
        before = F.substr(text, done["at"] + 1, s["start"] - done["at"])
        merged = state(F.greatest(done["at"], s["end"]), F.least(done["kind"], s["kind"]), done["out"])
        return F.when(s["start"] < done["at"], merged).otherwise(state(s["end"], s["kind"], F.concat(closed(done), before)))

    start = state(F.lit(0), F.lit(-1), F.lit(""))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, add, lambda done: F.concat(closed(done), F.substr(text, done["at"] + 1, F.length(text)))))
