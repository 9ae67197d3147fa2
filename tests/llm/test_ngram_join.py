"""The n-gram Jaccard join against comparing all pairs."""

import random

import numpy as np
import pytest

from churnwise.llm import ngram_join, overlaps

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "su") for b in ("ban", "dor", "fel", "gis", "hum")]


def prose(seed, size):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size))


def edited(text, edits, seed):
    """The text with so many words replaced, as a made-up near copy."""
    draw, words = random.Random(seed), text.split()
    for at in draw.sample(range(len(words)), edits):
        words[at] = f"new{draw.randrange(99)}"
    return " ".join(words)


def plain_components(rows):
    sets = {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    reached, ids = {i: i for i in sets}, sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in ids:
        before = dict(reached)
        for a, b in links:
            reached[a] = reached[b] = min(reached[a], reached[b])
        if before == reached:
            return {i: (len(sets[i]), reached[i]) for i in ids}


@pytest.mark.parametrize("block_rows", [overlaps.BLOCK_ROWS, 7])
def test_components_match_all_pairs(spark, monkeypatch, block_rows):
    """A large group of near copies on either side of the threshold, small ones, and odd rows; in whole and in split blocks."""
    monkeypatch.setattr(overlaps, "BLOCK_ROWS", block_rows)
    base = prose(1, 120)
    texts = [edited(base, i % 6, i) for i in range(60)]
    texts += [edited(prose(100 + i // 3, 5 + i), i % 3, i) for i in range(60)] + [prose(300 + i, 4 + i % 4) for i in range(40)]
    texts += [base + " " + prose(3, k) for k in range(0, 40, 3)] + [None, "", " \n", "Two words", "two\tWORDS", "é ü x", prose(9, 8000), prose(9, 8001)]
    order = list(range(len(texts)))
    random.Random(2).shuffle(order)
    rows = [(i, texts[k]) for i, k in enumerate(order)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, node int, pivot string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.joined_documents(docs).collect()}
    expected = plain_components(rows)
    assert got == expected
    assert any(c < i for i, (_, c) in expected.items() if len(texts[order[i]] or '') > 500)  # some long texts are linked


def test_missing_and_repeated_ids(spark):
    a, b = prose(5, 50), prose(6, 50)
    rows = [(4, a), (4, a), (None, a), (9, a), (8, b), (None, None)]
    got = ngram_join.joined_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (4, 4), (4, 4), (8, 8), (9, 4)]
    assert ngram_join.joined_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linked_sets_share_a_block_key():
    """Random sets just above the threshold, for all kinds of sizes."""
    draw = np.random.default_rng(1)
    for size in [2, 5, 7, 13, 14, 40, 41, 150, 700]:
        for _ in range(60):
            grams = draw.integers(0, 2**63, 2 * size).astype(np.uint64)
            lost = draw.integers(0, size * 15 // 100 + 1)
            other = np.r_[grams[:size - lost], grams[size:size + draw.integers(0, max(1, size * 15 // 100 - lost + 1))]]
            shared = size - lost
            if 100 * shared < 85 * (size + len(other) - shared) or (lost == 0 and len(other) == size):
                continue
            left, right = ngram_join.block_keys([np.unique(grams[:size]), np.unique(other)], 85)
            assert np.intersect1d(left, right).size
