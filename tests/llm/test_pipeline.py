"""The corpus pipeline as a whole, over small tables made up for the test."""

import random

import pytest

import corpus_pipeline
from churnwise.llm import quality

WORDS = "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were all her she".split()


def prose(seed, size):
    """Sentences of common words and rarer ones that no other seed has."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) if draw.random() < 0.5 else f"w{seed}x{draw.randrange(400)}" for _ in range(size)) + "."


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")


JUNK = "$$ >>> 0101 ||| ### 99 :: "
DOCUMENTS = "doc_id long, text string, row string, row_key string, marks int, _a int, n_chars int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good and bad texts, a near copy, a benchmark copy under an id that a clean text has too, rows without id or text."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(900, 30)
    texts = [(i, prose(i, 200)) for i in range(40)] + [(100 + i, JUNK * (20 + i)) for i in range(40)]
    texts += [(200, prose(3, 200) + " end"), (201, prose(201, 90) + " " + item), (201, prose(202, 90)), (None, prose(203, 90)), (None, prose(204, 90))]
    save(spark, folder, "documents", [(i, t, "r", "k", 1, 2, len(t)) for i, t in texts] + [(300, None, None, None, None, None, None)], DOCUMENTS)
    save(spark, folder, "labels", [(i, int(i < 100), 0) for i, _ in texts[:80]] + [(None, 0, 0)], "doc_id long, quality int, toxic int")
    save(spark, folder, "benchmark", [(1, item), (2, None)], "item_id long, text string")
    return folder


def test_each_stage_takes_out_what_it_should(spark, corpus):
    docs = corpus_pipeline.read_table(spark, corpus, "documents")
    original, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), name)
        assert docs.columns == original
        kept.append({(r.doc_id, (r.text or "")[:8]) for r in docs.collect()})
    start = {(i, prose(i, 200)[:8]) for i in range(40)}
    others = {(201, prose(202, 90)[:8]), (None, prose(203, 90)[:8]), (None, prose(204, 90)[:8])}
    leak = {(201, prose(201, 90)[:8])}
    assert start | others | leak <= kept[0] and not any(100 <= (i or 0) < 200 for i, _ in kept[0])
    assert kept[1] == kept[0] - {(200, prose(3, 200)[:8])}
    assert kept[2] == kept[1] and kept[3] == kept[2] - leak


def test_run_packs_every_kept_document(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in pieces} >= {*range(40), 201, None}
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and sum(n for _, n in parts) <= 2048


def test_empty_tables(spark, tmp_path):
    save(spark, str(tmp_path), "documents", [], DOCUMENTS)
    save(spark, str(tmp_path), "labels", [], "doc_id long, quality int, toxic int")
    save(spark, str(tmp_path), "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_scores_tell_labelled_texts_apart(spark, corpus):
    """Labels of every other document, and the scores of the rest."""
    docs, labels = (corpus_pipeline.read_table(spark, corpus, n) for n in ("documents", "labels"))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, labels, labels.doc_id % 2 == 0).collect()}
    assert all(scores[i] > 0.5 for i in range(1, 40, 2)) and all(scores[i] < 0.5 for i in range(101, 140, 2))
