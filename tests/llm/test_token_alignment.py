"""Aligned tokens against a plain walk over both tokenizers' output, with odd texts among them."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revbridge.llm import token_alignment

RNG = np.random.default_rng(5)
WORDS = "river stone's cloud, market! winter Garden über naïve 1234 антарктида 東京都 résumé".split()
# Made-up texts: null, empty, changed by one tokenizer, special strings, odd spaces, long runs and repeats.
TEXTS = [None, "", "a", " ", "  two  spaces ", "one\n two\t\tthree", "<|endoftext|> and </s>", "has ▁ inside", "x" * 3000, "ab" * 2000, "\x00\x01 é́ 🙂🙂",
         "a a a", "a a a", " ".join(RNG.choice(WORDS, 4000)), " ".join(RNG.choice(WORDS, 30))]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(text, level, pieces, symbols):
    """Groups of both tokenizers' ids, found token by token."""
    if not text:
        return []
    a, b = level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    spell_a = [bytes(symbols[s] for s in level.id_to_token(i)) for i in a]
    spell_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
    if not b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum(list(map(len, spell_a))).tolist(), np.cumsum(list(map(len, spell_b))).tolist()
    cuts, groups = sorted(set(ends_a) & set(ends_b)), []
    for start, end in zip([0, *cuts], cuts):
        groups.append(([i for i, e in zip(a, ends_a) if start < e <= end], [i for i, e in zip(b, ends_b) if start < e <= end]))
    return groups


def test_alignment_equals_a_walk(spark, files):
    level, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    level.encode_special_tokens = True
    symbols = token_alignment.bytes_of_symbols()
    assert len(set(symbols.values())) == len(symbols) == 243
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row long, pairs string").repartition(3)
    width = token_alignment.pair_width(*files)
    aligned = token_alignment.align_tokens(docs, *files)
    written = {r.doc_id: r.groups for r in aligned.select("doc_id", "groups").collect()}
    found = {small: {r.doc_id: r for r in token_alignment.link_strength(aligned, width, small).collect()} for small in (1_000_000, 20)}

    groups = [walk(t, level, pieces, symbols) for t in TEXTS]
    links = [Counter((a, b) for own_a, own_b in g for a in own_a for b in own_b) for g in groups]
    documents = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for i, g in enumerate(groups):
        assert written[i] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        for rows in found.values():
            assert (rows[i].n_a, rows[i].n_b, rows[i].n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
            assert rows[i].n_links == links[i].total()
            assert rows[i].n_best == sum(n for pair, n in links[i].items() if documents[pair] == highest[pair[0]])
            assert rows[i].count_sum == sum(n * documents[pair] for pair, n in links[i].items())


def test_groups_do_not_depend_on_where_reading_starts():
    ends = [np.append(0, np.cumsum(RNG.integers(1, 5, 400))) for _ in range(2)]
    total = min(e[-1] for e in ends)
    ends = [np.append(e[e < total], total) for e in ends]
    whole = token_alignment.groups(*ends, np.array([0]))
    assert np.array_equal(whole, token_alignment.groups(*ends, np.arange(0, total, 7)))
    assert np.array_equal(ends[0][whole[:, 1]], ends[1][whole[:, 3]])


def test_large_groups_are_counted():
    a, b = RNG.integers(0, 5, 30), RNG.integers(0, 5, 40)
    text, pairs, times = token_alignment.links(np.array([[0, 30, 0, 40]]), a, b, np.full(30, 2), 100)
    assert dict(zip(pairs.tolist(), times.tolist())) == Counter((100 * x + y) for x in a.tolist() for y in b.tolist())
    assert set(text.tolist()) == {2}


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.link_strength(token_alignment.align_tokens(docs, *files), 60_000).count() == 0
