"""Fingerprints against exact sets of shingles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revbridge.llm import fingerprints as fp

RNG = np.random.default_rng(7)


def prose(n):
    return " ".join(map(str, RNG.integers(0, 5000, n)))


def shingles(text):
    own = (text or "").split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


LONG = prose(20_000)
# Made-up texts: null, blank, short, a long one, a part of it, and both halves of a text and the whole.
TEXTS = [None, " \n", "one", "one two three", LONG, " ".join(LONG.split()[5000:7000]), prose(3000), "one\n two\tthree "]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return fp.add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(2)).cache()


def test_a_fixed_share_of_all_shingles_is_kept(table):
    found = {r.doc_id: r.fingerprint for r in table.collect()}
    assert found[0] == found[1] == [] and len(found[2]) == len(found[3]) == 1 and found[3] == found[7]
    for i in (4, 5, 6):
        expected = len(shingles(TEXTS[i])) / fp.SHARE
        assert abs(len(found[i]) - expected) < 5 * expected ** 0.5
        assert found[i] == sorted(set(found[i])) and 0 <= found[i][0] and found[i][-1] < (1 << 63) // fp.SHARE


def test_containment_of_unequal_texts(table):
    pairs = table.alias("x").join(table.alias("y"), F.col("x.doc_id") <= F.col("y.doc_id"))
    x, y = F.col("x.fingerprint"), F.col("y.fingerprint")
    rows = pairs.select("x.doc_id", F.col("y.doc_id").alias("other"), fp.containment(y, x).alias("inside"), fp.resemblance(x, y).alias("alike")).collect()
    for r in rows:
        a, b = shingles(TEXTS[r.doc_id]), shingles(TEXTS[r.other])
        assert abs(r.inside - (len(a & b) / len(b) if b else 1)) < 0.1
        assert abs(r.alike - (len(a & b) / len(a | b) if a | b else 1)) < 0.1


def test_merging_equals_the_fingerprint_of_all_shingles(spark, table):
    found = {r.doc_id: r.fingerprint for r in table.collect()}
    rows = fp.group_fingerprints(table.withColumn("part", F.when(F.col("doc_id") > 3, "long")), "part").collect()
    assert sorted(r.hash for r in rows if r.part) == sorted({h for i in (4, 5, 6) for h in found[i]})
    short = {*found[2], *found[3]}
    assert {r.hash for r in rows if not r.part} == {min(short), *(h for h in short if h < (1 << 63) // fp.SHARE)}
    both = table.alias("x").join(table.alias("y"), F.expr("x.doc_id = 4 and y.doc_id = 6")).select(fp.merged(F.col("x.fingerprint"), F.col("y.fingerprint")).alias("m")).first().m
    assert both == sorted({*found[4], *found[6]})


def test_written_fingerprints_and_empty_tables(spark, table):
    texts = {r.doc_id: r.text for r in table.select("doc_id", fp.written(F.col("fingerprint")).alias("text")).collect()}
    assert texts[0] == "" and len(texts[3]) == 16 and texts[3] == texts[7] != texts[2]
    assert fp.group_fingerprints(table.limit(0), "doc_id").count() == 0


def test_only_native_functions_are_planned(table):
    plan = fp.group_fingerprints(fp.add_fingerprints(table.drop("fingerprint")), "doc_id")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
