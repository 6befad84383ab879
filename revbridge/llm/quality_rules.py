"""Document quality by weak supervision: rules vote or abstain, and a model of their accuracies decides.

Each rule looks at one measure of a text and either votes, for good or for bad, or abstains. Without labels,
expectation-maximisation over the vote patterns of the whole corpus estimates how often each rule votes on
good and on bad documents. A document's verdict is its posterior probability of being good, so a rule that
often misfires can't reject a document alone, while a reliable one, or several weak ones together, can.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbridge.llm.storage import store

SPACE = "[\\x20\\x09-\\x0D]+"
GOOD, BAD = "good", "bad"
#: How often a rule votes, at first, in the class it votes for and in the other. A defect is rare even among
#: bad documents, and hardly occurs in good ones.
START = {GOOD: (0.6, 0.3), BAD: (0.15, 0.005)}
#: Each rule: what it votes for, and when; otherwise it abstains.
RULES = {
    "clean_prose": (GOOD, "n_words >= 100 AND n_symbols + n_marks + n_dup_lines = 0"),
    "too_short": (BAD, "n_words < 50"),
    "long_words": (BAD, "word_chars > 14 * n_words"),
    "symbols": (BAD, "n_symbols > 0.1 * n_words"),
    "repeated_lines": (BAD, "n_dup_lines > 0.5 * n_lines"),
    "repeated_words": (BAD, "n_repeat_words > 0.3 * n_words"),
    "capitals": (BAD, "n_capitals > 0.3 * word_chars"),
    "marks": (BAD, "n_marks > 0.3 * n_words"),
}


def three_word_windows(hashes: Column) -> Column:
    """A 64-bit hash of the three words from each position on, over the hashes of single words."""
    full = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    return F.transform(full, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))


def repeated_positions(hashes: Column, positions: Column) -> Column:
    """Positions, in order, of windows that occur more than once; both arrays are sorted by hash."""
    same = lambda i, j: F.coalesce(F.get(hashes, i) == F.get(hashes, j), F.lit(False))
    return F.sort_array(F.filter(positions, lambda _, i: same(i, i - 1) | same(i, i + 1)))


def covered(at: Column) -> Column:
    """Positions covered by three-word windows that start at the sorted positions ``at``."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    add = lambda done, i: F.struct((done["n"] + F.least(i - done["last"], F.lit(3))).alias("n"), i.alias("last"))
    return F.coalesce(F.aggregate(at, start, add, lambda done: done["n"]), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(document, measures)``: each row of ``docs`` as a struct, and what its whole text measures.

    Words are runs of characters other than ASCII white space. Null counts as an empty text, all of whose
    measures are 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.struct("*").alias("document"), value.alias("text"),
        F.filter(F.split(value, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(value, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"))
    hashed = split.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    hashed = hashed.select("document", "text", "words", "lines", three_word_windows(F.col("hashes")).alias("windows"))
    hashed = hashed.select("*", F.sort_array("windows").alias("sorted"))
    repeats = F.exists(F.transform("sorted", lambda h, i: h == F.get("sorted", i + 1)), lambda same: F.coalesce(same, F.lit(False)))
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    found = hashed.select("document", "text", "words", "lines", placed.alias("windows"))
    found = found.select("document", "text", "words", "lines", 
                         F.transform("windows", lambda w: w["h"]).alias("h"), F.transform("windows", lambda w: w["i"]).alias("i"))
    found = found.select("document", "text", "words", "lines", repeated_positions(F.col("h"), F.col("i")).alias("at"))
    only = lambda chars: F.length(F.regexp_replace("text", f"[^{chars}]+", ""))
    return found.select("document", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        only("#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered(F.col("at")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        only("A-Z").cast("long").alias("n_capitals"),
        only("!?=_{}~^").cast("long").alias("n_marks")).alias("measures"))


def votes() -> list[Column]:
    """One boolean for each rule, over the measures: true if it votes, false if it abstains."""
    return [F.expr(condition).alias(name) for name, (_, condition) in RULES.items()]


def fit(patterns: list[tuple[tuple[bool, ...], int]], steps: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """Log odds of a document being good: a constant, and for each rule what abstaining and voting add.

    ``patterns`` are the distinct votes with their number of documents. A rule's voting rates in the two
    classes start from ``START``, for where it is right and where it is wrong, with the weight of half
    the documents, and the first stays at least 1.2 times the second. So the classes keep their meaning even
    where defects don't occur together, and a rule that misfires often still loses its say.
    """
    total = max(1, sum(n for _, n in patterns))
    prior = 0.8
    other = {GOOD: BAD, BAD: GOOD}
    rates = [dict(zip((side, other[side]), START[side], strict=True)) for side, _ in RULES.values()]

    def odds() -> tuple[float, list[tuple[float, float]]]:
        return math.log(prior / (1 - prior)), [(math.log((1 - r[GOOD]) / (1 - r[BAD])), math.log(r[GOOD] / r[BAD])) for r in rates]

    for _ in range(steps):
        bias, added = odds()
        good = [1 / (1 + math.exp(-bias - sum(a[vote] for a, vote in zip(added, p, strict=True)))) for p, _ in patterns]
        part = {GOOD: [g * n for g, (_, n) in zip(good, patterns, strict=True)], BAD: [(1 - g) * n for g, (_, n) in zip(good, patterns, strict=True)]}
        prior = (sum(part[GOOD]) + 0.8 * total) / (2 * total)
        for j, (side, _) in enumerate(RULES.values()):
            for kind, start in zip((side, other[side]), START[side], strict=True):
                voted = sum(n for n, (p, _) in zip(part[kind], patterns, strict=True) if p[j])
                rates[j][kind] = min(0.99, max(0.001, (voted + start * total / 2) / (sum(part[kind]) + total / 2)))
            rates[j][other[side]] = min(rates[j][other[side]], rates[j][side] / 1.2)
    return odds()


def judge(measured: DataFrame) -> DataFrame:
    """Adds ``quality``, the probability that a document is good, to the rows of ``measure``.

    The measured rows are stored, since the votes of all of them are counted before any is judged. The
    driver receives the counts of distinct vote patterns, at most two to the power of the number of rules.
    An empty table gives no rows.
    """
    stored = store(measured, "measured")
    counts = stored.select("measures.*").groupBy(*votes()).count().collect()
    bias, added = fit([(tuple(row[:-1]), row[-1]) for row in counts])
    voted = stored.select("document", "measures", "measures.*").select("document", "measures", F.struct(*votes()).alias("votes"))
    log_odds = F.lit(bias)
    for name, (abstained, voted_so) in zip(RULES, added, strict=True):
        log_odds = log_odds + F.when(F.col("votes")[name], voted_so).otherwise(abstained)
    return voted.select("document", "measures", "votes", (1 / (1 + F.exp(-log_odds))).alias("quality"))
