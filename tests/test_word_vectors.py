"""Learned ticket vectors against a full decomposition, and themes of made-up vocabularies."""

import re

import numpy as np
import pytest

from churnwise.operators import word_vectors as WV
from churnwise.plans import tickets as TK


def weights(texts):
    bags = [re.findall(r"[^\W\d_]+", text.lower()) for text in texts]
    words = sorted({word for bag in bags for word in bag})
    counts = np.array([[bag.count(word) for word in words] for bag in bags], float)
    rows = counts * np.log(len(texts) / (counts > 0).sum(0))
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


@pytest.fixture(scope="module")
def drawn():
    """Made-up texts of 2,000 words, common ones first; some are copies, some have no word."""
    rng = np.random.default_rng(3)
    names = ["".join(rng.choice(list("abcdefghij"), 7)) for _ in range(2000)]
    texts = [" ".join(names[i] for i in np.minimum(rng.zipf(1.3, rng.integers(1, 60)) - 1, 1999)) for _ in range(700)]
    return texts + texts[:50] + ["", "12 34 !"]


def test_vectors_keep_nearly_all_that_32_directions_can(spark, drawn, monkeypatch):
    monkeypatch.setattr(WV, "CHUNK_ENTRIES", 3000)
    texts = spark.createDataFrame([*enumerate(drawn), (9999, None)], "ticket_id long, body string")
    model = WV.learn_word_vectors(texts, "ticket_id", "body").checkpoint()
    found = {r.ticket_id: np.array(r.vector) for r in WV.text_vectors(texts, model, "ticket_id", "body").collect()}
    assert sorted(found) == list(range(len(drawn)))
    vectors = np.array([found[i] for i in range(len(drawn))])
    rows = weights(drawn)
    assert (vectors**2).sum() >= 0.99 * (np.linalg.svd(rows, compute_uv=False)[:32] ** 2).sum()
    assert np.linalg.norm(vectors, axis=1).max() <= 1 + 1e-6
    assert not vectors[-2:].any() and np.allclose(vectors[:50], vectors[700:750], atol=1e-9)
    loadings = np.array([r.vector for r in model.orderBy("word").collect()])
    assert np.allclose(loadings.T @ loadings, np.eye(32), atol=1e-6) and np.allclose(rows @ loadings, vectors, atol=1e-6)
    later = spark.createDataFrame([(1, drawn[0].upper() + " 77 unheardof"), (2, "unheardof")], "ticket_id long, body string")
    placed = {r.ticket_id: r.vector for r in WV.text_vectors(later, model, "ticket_id", "body").collect()}
    assert np.allclose(placed[1], vectors[0], atol=1e-9) and not any(placed[2])


def test_few_words_and_no_texts(spark):
    texts = spark.createDataFrame([(1, "late bill"), (2, "bill"), (3, "slow")], "ticket_id long, body string")
    for rows, n in ((texts, 3), (texts.limit(0), 0)):
        vectors = [r.vector for r in WV.text_vectors(rows, WV.learn_word_vectors(rows, "ticket_id", "body"), "ticket_id", "body").collect()]
        assert len(vectors) == n and all(len(v) == 32 and np.isclose(np.linalg.norm(v), 1) for v in vectors)


def test_themes_follow_vocabularies(spark):
    rng = np.random.default_rng(8)
    letters = "abcdef"
    texts = [" ".join(letters[i % 6] * 3 + chr(97 + n % 26) + "xy"[n // 26] for n in rng.integers(0, 30, 10)) for i in range(1200)]
    texts[6] = texts[0].upper()
    df = spark.createDataFrame(list(enumerate(texts)), "ticket_id long, body string")
    themes = WV.text_themes(df, "ticket_id", "body").checkpoint()
    found = {r.ticket_id: r.theme for r in themes.collect()}
    table = np.zeros((6, 6), int)
    for i, theme in found.items():
        table[i % 6, theme - 1] += 1
    assert len(found) == 1200 and table.max(0).sum() >= 1080 and found[0] == found[6]
    for row in WV.theme_words(df, themes, "ticket_id", "body").collect():
        vocabulary = letters[table[:, row.theme - 1].argmax()] * 3
        assert len(set(row.theme_words)) == 5 and all(word.startswith(vocabulary) for word in row.theme_words)


def test_complaint_themes_agree_with_their_customers(spark, duck, data_root):
    folder = f"{data_root}/sf0.001"
    rows = TK.complaint_themes(spark, folder).collect()
    assert len({r.ticket_id for r in rows}) == len(rows)
    per_theme = {(r.theme, tuple(r.theme_words), r.num_customers, r.churn_rate_pct) for r in rows}
    assert len(per_theme) == len({r.theme for r in rows}) <= 6
    con = duck(folder).cursor()
    con.execute("CREATE TEMP TABLE found (ticket_id BIGINT, theme INT)")
    con.executemany("INSERT INTO found VALUES (?, ?)", [(r.ticket_id, r.theme) for r in rows])
    counted = con.execute("""WITH latest AS (SELECT customerID, max(exported_at) AS seen FROM subscribers GROUP BY customerID)
        SELECT theme, count(DISTINCT customerID) FILTER (opened_at <= seen)
        FROM found JOIN support_tickets USING (ticket_id) LEFT JOIN latest USING (customerID) GROUP BY theme""").fetchall()
    assert dict(counted) == {theme: n for theme, _, n, _ in per_theme}
