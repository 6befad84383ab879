"""Ranked search against scores of all documents, computed with plain whole numbers."""

import math
import re
from collections import Counter

import numpy as np

from revbridge.llm import lexical_search
from revbridge.llm.rows import Rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RNG = np.random.default_rng(3)
WORDS = [f"{a}{b}" for a in ("stone", "rív", "Cloud", "9", "東") for b in range(40)]


def prose(n):
    return " ".join(RNG.choice(WORDS, n, p=np.arange(1, 201) / 20100))


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(texts, query):
    counts = [Counter(terms(t)) for t in texts]
    lengths = [c.total() for c in counts]
    documents, total = sum(n > 0 for n in lengths), sum(lengths)
    scores = []
    for own, n in zip(counts, lengths):
        score = 0
        for term in set(terms(query)):
            if own[term]:
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in c for c in counts) + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * (10 + 90 * n * documents // total)))
        scores.append(score)
    return scores


def test_results_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)
    texts = [None, "", "?!", "stone1", *[prose(n) for n in RNG.integers(1, 90, 400)], prose(4000)]
    texts += texts[10:30]
    queries = [(1, prose(20)), (2, "unknown"), (3, None), (4, texts[12]), (5, "STONE1, stone1!"), (6, "stone39"), (None, "cloud3"), (7, "stone2"), (7, "rív2")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "stone1", 0)], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, terms string")
    found = lexical_search.rank_documents(docs, asked).collect()
    joined = dict(queries[:-2]) | {7: "stone2 rív2"}
    for item, text in joined.items():
        scores = all_scores(texts, text)
        best = sorted((i for i, s in enumerate(scores) if s), key=lambda i: (-scores[i], i))[:10]
        assert [(r.doc_id, r.score) for r in sorted((r for r in found if r.item_id == item), key=lambda r: r["rank"])] == [(i, scores[i]) for i in best], text


def test_balls_bound_their_documents_and_are_passed_over():
    groups = [RNG.choice(np.arange(40 * g, 40 * g + 40), (60, 12)) for g in range(5)]
    rows = [np.unique(r) for g in groups for r in g]
    held = Rows.of([r.tolist() for r in rows])
    values = RNG.integers(1, 10**6, len(held.values))
    weight = RNG.integers(0, 9000, 200)
    queries = lexical_search.Queries(Rows.of([list(range(5)), list(range(40, 60))]), weight)
    tree = lexical_search.BallTree(held, values, queries, leaf=16)
    for query, wanted in enumerate((set(range(5)), set(range(40, 60)))):
        exact = np.array([sum(int(weight[t]) * int(v) for t, v in zip(held.values[i:j], values[i:j]) if t in wanted) for i, j in zip(held.first, held.first[1:])])
        for (start, stop), bound in zip(tree.ranges, tree.bounds):
            assert exact[tree.order[start:stop]].max() <= bound[query]
        best = tree.search(query, np.arange(300), np.zeros((0, 2), np.int64), 5)
        order = [i for i in np.lexsort((np.arange(300), -exact)) if exact[i]][:5]
        assert best.tolist() == [[-exact[i], i] for i in order]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "stone")], "doc_id long, text string")
    asked = spark.createDataFrame([("a", "stone")], "item_id string, text string")
    assert lexical_search.rank_documents(docs, asked).count() == 1
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0
