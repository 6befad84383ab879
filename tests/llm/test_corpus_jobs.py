"""Each corpus job against a brute-force version, over small rows with odd cases among them."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from revbridge.llm import (
    language_model,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    token_counts,
    toxicity,
    vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = "the of and river stone cloud market winter garden silver window letter morning paper engine harbour".split()
RNG = np.random.default_rng(1)


def prose(n):
    return " ".join(RNG.choice(VOCABULARY, n))


PASSAGE, LONG = prose(40), prose(6000)
# Made-up texts: null, blank, copies, near copies, a shared passage, odd characters and personal data.
TEXTS = [None, "", " \n\t ", "One", PASSAGE, PASSAGE, PASSAGE + " end", prose(30) + "\n" + PASSAGE, LONG, LONG + " x",
         "Ünï   日本語 <|endoftext|> it's\r\n  3.14!", "mail a.b@c.example now, or 10.0.0.256 and 10.0.0.1",
         "card 4539 1488 0343 6467 call +1 (555) 010-9999, not 4539 1488 0343 6468", "stone \x0bpaper\x1cink", "a b\nc d\na b\n#$% A B"]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids, and columns named like those that the jobs use."""
    rows = [(i, t, None if i % 3 else "web", 7, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, document string").repartition(3)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def words(text, lower=False):
    found = WORD.findall(text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found] if lower else found


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, found = Tokenizer.from_file(path), by_id(token_counts.count_tokens(docs, path))
    for i, text in enumerate(TEXTS):
        assert found[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), text
        assert found[i].n_bytes == len((text or "").encode())


def test_packing_restores_every_document(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=1000).collect()
    library, total = Tokenizer.from_file(path), 0
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length) for r in pieces] == [(a, min(1000, len(ids) - a)) for a in range(0, len(ids), 1000)]
        total += len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1000
    assert len(sequences) <= -(-total // 1000) + 1


def test_best_two_fit_exchanges_the_smallest():
    sequence, _ = packing.pack(np.array([60, 30, 25, 15]), 100)
    assert sorted(np.bincount(sequence, [60, 30, 25, 15])) == [30, 100]


def test_quality_measures_and_verdicts(docs):
    rows = quality_rules.judge(quality_rules.measure(docs)).select("document.doc_id", "measures.*", "quality").collect()
    for row in rows:
        own = words(TEXTS[row.doc_id])
        windows = list(zip(own, own[1:], own[2:]))
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (TEXTS[row.doc_id] or "").split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(own), sum(map(len, own)), len(inside), len(lines) - len(set(lines)))
        assert 0 <= row.quality <= 1
    assert len(rows) == len(TEXTS)


def test_rules_agree_on_defects():
    n = len(quality_rules.RULES)
    clean, silent = (True, *[False] * (n - 1)), (False,) * n
    symbols = tuple(name == "symbols" for name in quality_rules.RULES)
    bias, added = quality_rules.fit([(clean, 800), (silent, 150), (symbols, 50)])
    odds = lambda votes: bias + sum(a[v] for a, v in zip(added, votes, strict=True))
    assert odds(clean) > 0 and odds(silent) > 0 and odds(symbols) < 0


def test_near_duplicates_equal_all_pairs(docs):
    found = by_id(near_duplicates.near_duplicate_groups(docs, shingle_words=2))
    sets = []
    for text in TEXTS:
        own = words(text, lower=True)
        sets.append(set(zip(own, own[1:])) or ({tuple(own)} if own else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert [found[i].component_id for i in range(len(sets))] == root
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def test_one_row_of_each_group_stays(spark):
    rows = [(4, PASSAGE), (4, PASSAGE), (4, LONG), (3, LONG + " x"), (None, PASSAGE), (None, prose(50)), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[3], rows[5], rows[6]])


def test_one_shared_key_makes_a_candidate(spark):
    rows = [(i, 50, i, [7, *range(100 * i, 100 * i + 9)], [8, *range(100 * i + 10, 100 * i + 19)]) for i in (1, 2, 3)]
    grouped = spark.createDataFrame(rows, "id long, n long, root long, left array<long>, right array<long>")
    assert sorted(map(tuple, near_duplicates.between_all(grouped, 80).collect())) == [(1, 2), (1, 3), (2, 3)]


def test_sketches_rule_out_unlike_candidates_only(spark):
    """Sets 1 and 2 share 90 % of their union, set 3 shares 60 % with either, though all have a key in common."""
    hashes = np.random.default_rng(5).integers(0, 2**64, 700, np.uint64)
    sets = {1: hashes[:380], 2: hashes[20:400], 3: hashes[100:480]}
    rows = [(i, len(own), i, [7], [8], near_duplicates.odd_bins(np.sort(own)).tolist()) for i, own in sets.items()]
    grouped = spark.createDataFrame(rows, "id long, n long, root long, left array<long>, right array<long>, odd array<long>")
    assert list(map(tuple, near_duplicates.between_all(grouped, 80).collect())) == [(1, 2)]


def test_tables_hold_only_documents_that_meet_another_group(spark):
    rows = [(i, 50, [0], [left, 10 + i], [right, 20 + i]) for i, left, right in ((1, 7, 8), (2, 7, 8), (3, 7, 8), (4, 7, 9), (5, 6, 5), (6, 6, 5))]
    firsts = spark.createDataFrame(rows, "id long, n long, odd array<long>, left array<long>, right array<long>")
    firsts = firsts.select("id", "n", "odd", *[F.concat(c, F.array_repeat(F.col("id"), near_duplicates.COLLECTION - 2)).alias(c) for c in ("left", "right")])
    roots = spark.createDataFrame([(2, 1), (6, 5)], "id long, root long")
    found = near_duplicates.undecided(firsts, roots).collect()
    assert {row.id: (len(row.left), len(row.right)) for row in found} == {1: (1, 1), 2: (1, 1), 3: (1, 1)}


def test_repeats_equal_a_window_search(docs):
    found, first = by_id(repeated_passages.remove_repeats(docs)), {}
    for i, text in enumerate(TEXTS):
        own = words(text)
        keep = [True] * len(own)
        for at in range(len(own) - 12):
            if first.setdefault(tuple(own[at:at + 13]), i) < i:
                keep[at:at + 13] = [False] * 13
        assert (found[i].n_words, found[i].n_removed) == (len(own), keep.count(False))
        assert found[i].kept == " ".join(w for w, k in zip(own, keep) if k)


def test_automaton_matches_substrings():
    automaton, text = repeated_passages.SuffixAutomaton(), "abcbcbd"
    automaton.add(list(text))
    automaton.add(list("dab"))
    for end, n in enumerate(automaton.matches(list("cbcdabcx")), 1):
        runs = [k for k in range(end + 1) if "cbcdabcx"[end - k:end] in text + "|dab"]
        assert n == max(runs)


def test_personal_data_and_masking(docs):
    found = personal_data.find_personal_data(docs)
    rows = {r.doc_id: r for r in found.select("document.doc_id", "entities", personal_data.masked(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert rows[11].clean == "mail [email] now, or 10.0.0.256 and [ip]"
    assert rows[12].clean == "card [card] call [phone], not 4539 1488 0343 6468"
    assert all(not rows[i].entities and rows[i].clean == (TEXTS[i] or "") for i in range(11))


def test_terms_that_reveal_an_entity_are_found(spark):
    texts = [f"{w} codename Bluebird writes from x@y.example" for w in VOCABULARY[:5]] + [f"{w} writes from home" for w in VOCABULARY * 20]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    terms = {s.match for row in found.select("spans").collect() for s in row.spans if s.kind == personal_data.KINDS.index("term")}
    assert terms == {"codename", "Bluebird"}


def test_copies_do_not_hide_a_revealing_term(spark):
    texts = [f"{w} codename Bluebird writes from x@y.example" for w in VOCABULARY[:5]] + [f"{w} writes from home" for w in VOCABULARY * 20]
    found = personal_data.find_entities(spark.createDataFrame([(t,) for t in texts + texts[:1] * 300], "text string"))
    assert {r.term for r in personal_data.revealing_terms(found).collect()} == {"codename", "bluebird"}


def test_overlapping_spans_are_masked_whole(spark):
    # A made-up card number in brackets, which are part of the terms around it.
    texts = [f"{w} pays by (4539 1488 0343 6467) today" for w in VOCABULARY[:3]] + [f"{w} pays by card today" for w in VOCABULARY * 20]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    clean = {r.clean for r in found.where(F.size("entities") > 0).select(personal_data.masked(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert clean == {f"{w} pays by [card] today" for w in VOCABULARY[:3]}


def test_mixing_follows_the_weights(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'t' AS text", "if(id < 5000, 'big', null) AS source", "1 AS copy")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    first = mixing.mix_sources(docs, weights).select("document.doc_id", "document.source", "copy").collect()
    shares = Counter(r.source for r in first)
    assert abs(shares["big"] - 3000) < 250 and abs(shares[None] - 3000) < 250
    assert Counter(first) == Counter(mixing.mix_sources(docs, weights).select("document.doc_id", "document.source", "copy").collect())


def test_vector_search_recall_and_copies(spark):
    vectors = RNG.normal(size=(700, 16)).round(3)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (950, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0"), shard_rows=300).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(0, 700, 50):
        cosines = unit @ unit[query]
        cosines[query] = -9
        best = np.lexsort((np.arange(700), -cosines.round(12)))[:5]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert hits / 70 >= 0.9 and {r.query_id for r in found} == set(range(0, 700, 50))
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [100, 101, 102, 103, 104]


def test_vector_search_sends_each_graph_once_for_a_block_of_queries(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(RNG.normal(size=(400, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 4 = 0"), shard_rows=100)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "collect_list" not in plan
    assert found.count() == 500


def test_large_tables_get_larger_shards():
    assert [vector_search.shard_count(n) for n in (0, 8192, 8193, 600_000, 6_000_000)] == [1, 1, 2, 24, 184]


def test_likelihood_counts_and_learning(docs, spark):
    # Made-up sentences in which each word fixes the next one.
    text = " ".join(VOCABULARY)
    training = spark.createDataFrame([(i, " ".join([text] * 8)) for i in range(1500)], "doc_id long, text string")
    found = by_id(language_model.score_documents(docs.union(spark.createDataFrame([(99, text, None, 0, "")], docs.schema)), training))
    total = 1500 * (8 * len(VOCABULARY) + 1)
    for i, text_ in enumerate(TEXTS):
        own = words(text_, lower=True)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own) + 1, sum(w in VOCABULARY for w in own) + 1, total)
    assert found[99].score > found[99].base_score + 2


def test_words_that_end_in_a_capital_are_counted_with_the_others(spark):
    texts = ["a DE stone", "A de STONE", "a dE Stone", "A De stonE"]
    counts = language_model.count_tokens(spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)).collect()
    assert [r.n for r in counts] == [4] * 4 and len({r.hash for r in counts}) == 4


def test_the_language_model_learns_from_the_end_of_a_long_text(spark):
    # Made-up text: one word a million times, and after it sentences in which each word fixes the next one.
    text = " ".join(VOCABULARY)
    training = spark.createDataFrame([(0, " ".join(["the"] * 1_000_000 + [text] * 25_000))], "doc_id long, text string")
    found = language_model.score_documents(spark.createDataFrame([(1, " ".join([text] * 3))], training.schema), training).first()
    assert found.score > found.base_score + 10


def test_toxicity_learns_a_stem():
    # Made-up insults: any word that starts with "grumbl".
    texts = [prose(20) + (f" grumbl{e} " if i % 4 == 0 else " ") + prose(20) for i, e in enumerate(["ing", "er", "ed", "esome"] * 150)]
    toxic = np.array([float("grumbl" in t) for t in texts], np.float32)
    network = toxicity.Network()
    network.train(pa.array(texts), toxic)
    unseen = network.score(pa.array([prose(90) + " grumblish " + prose(30), prose(120), None, ""]))
    assert unseen[0] > 0.5 > unseen[1:].max()


def test_toxicity_learns_from_long_texts():
    # Made-up insults, all of them in texts of 500 words.
    texts = [prose(250) + (f" grumbl{e} " if i % 4 == 0 else " ") + prose(250) for i, e in enumerate(["ing", "er", "ed", "esome"] * 300)]
    network = toxicity.Network()
    network.train(pa.array(texts), np.array([float("grumbl" in t) for t in texts], np.float32))
    unseen = network.score(pa.array([prose(90) + " grumblish " + prose(30), prose(120)]))
    assert unseen[0] > 0.5 > unseen[1]


def test_toxicity_reads_words_to_their_end():
    # Made-up insults at the end of long compounds.
    stem = lambda: "".join(RNG.choice(list("abcdefghij"), 16))
    texts = [prose(20) + f" {stem()}{'grumbling' if i % 4 == 0 else stem()} " + prose(20) for i in range(600)]
    network = toxicity.Network()
    network.train(pa.array(texts), np.array([float("grumbl" in t) for t in texts], np.float32))
    unseen = network.score(pa.array([f"{prose(20)} {stem()}grumbling {prose(20)}", f"{prose(20)} {stem()}{stem()} {prose(20)}"]))
    assert unseen[0] > 0.5 > unseen[1]


@pytest.mark.parametrize("job", [
    lambda d: quality_rules.judge(quality_rules.measure(d)), near_duplicates.near_duplicate_groups, repeated_passages.remove_repeats, personal_data.find_personal_data,
    lambda d: mixing.mix_sources(d, mixing.flattened_weights(d)), lambda d: language_model.score_documents(d, d), lambda d: toxicity.score_toxicity(d, d.withColumn("toxic", F.lit(1))),
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))])
def test_empty_tables_give_no_rows(docs, job):
    assert job(docs.limit(0)).count() == 0
