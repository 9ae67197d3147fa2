"""The training-data operators against brute-force versions and exact round trips on small made-up rows."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnwise.llm import (components, decontamination, fingerprints, language_model, near_dedup, packing, quality,
                           substring_dedup, url_filter, warc)
from churnwise.llm.words import split_words

WORDS = [a + b for a in ("ka", "lo", "mi", "su", "te", "vo", "ra") for b in ("ban", "dor", "fel", "gis", "hum", "jat", "", "nex.")]


def prose(seed, size):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: unrelated, copied, edited, sharing a passage, repeating themselves, short, empty and null."""
    base, passage = prose(1, 300), prose(2, 60)
    edited = base.split()
    edited[40], edited[200] = "other", "words"
    return [base, base, " ".join(edited), prose(3, 80) + " " + passage + "\n" + prose(4, 50), passage + " " + prose(5, 90),
            (prose(6, 40) + "\t") * 3, "Two words", "two WORDS", "", None, " \n ", prose(7, 9000), "é ü x"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Documents with a column whose name the operators also use."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string").repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_words_match_bytes_split(texts):
    words = split_words(pa.array(texts))
    expected = [w for t in texts for w in (t or "").encode().split()]
    assert [words.word(i) for i in range(len(words.starts))] == expected
    assert len(set(words.hashes.tolist())) == len(set(expected))


def test_repeated_windows_are_removed(documents, texts):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    got = by_id(substring_dedup.removed_words(documents))
    for doc_id, words in enumerate(split):
        gone = {k for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for k in range(i, i + 35)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_text) == (len(words), len(gone), kept)
    cut = by_id(substring_dedup.without_repeats(documents))
    assert cut[11].text == texts[11] and cut[9].text is None and cut[0].part == "x"
    assert cut[0].text.split() == got[0].kept_text.split()


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    component = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    component[b] = min(component[a], component[b])
    got = by_id(near_dedup.near_duplicates(documents))
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(sets))] == [
        (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component))]


def test_near_copies_leave_one_text(spark):
    """Two texts that share 82% of their shingles: one stays, and stays whole."""
    base = prose(50, 300)
    edited = base.split()
    edited[20:300:50] = ["other"] * 6
    docs = spark.createDataFrame([(1, base), (2, " ".join(edited))], "doc_id long, text string")
    left = corpus_pipeline.repeated_passages_cut(spark, corpus_pipeline.one_of_each_group(spark, docs, ""), "")
    assert [tuple(r) for r in left.collect()] == [(1, base)]


def test_repeated_rows_leave_one_row(spark):
    """Rows that repeat an id or have none, through near copies and repeated passages."""
    a, b, c, d = (prose(60 + i, 80) for i in range(4))
    rows = [(7, a), (7, a), (None, b), (None, b), (None, c), (3, c), (9, c), (4, d), (4, prose(70, 80)), (None, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.repeated_passages_cut(spark, corpus_pipeline.one_of_each_group(spark, docs, ""), "")
    expected = [(7, a), (None, b), (3, c), (4, d), (4, prose(70, 80)), (None, None), (5, "")]
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, expected))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(40, 41)], "a long, b long")
    assert {r.node: r.component for r in components.connected_components(links).collect()} == {i: 0 for i in range(21)} | {40: 40, 41: 40}


def test_benchmark_items_are_found_with_edits(spark):
    item = prose(20, 30)
    edited = item.split()
    edited[7:8] = ["new", "words"]
    rows = [(1, prose(21, 50) + " " + item.upper()), (2, " ".join(edited) + " " + prose(22, 40)), (3, prose(23, 400)), (4, None), (5, item[:60])]
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(1, 9, 0), (2, 9, 2)]


def test_short_items_are_found_word_for_word(spark):
    items = ["one", "two three", "Two THREE", "a b c d e f g", "", None, "far off"]
    texts = ["zero two\tthree one", "one two three two three", "x a b c d e f g", "a b c d e f", "far", "off", None, ""]
    found = decontamination.leaked_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1),
                                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits, r.ends_at, r.item_words) for r in found.collect()) == [
        (0, 0, 0, 4, 1), (0, 1, 0, 3, 2), (0, 2, 0, 3, 2), (1, 0, 0, 1, 1), (1, 1, 0, 3, 2), (1, 2, 0, 3, 2), (2, 3, 0, 8, 7)]


@pytest.mark.parametrize("share", [0.05, 0.1, 0.2])
def test_edited_copies_are_found_as_by_comparing_all(spark, share):
    """Made-up copies with edits all over, against the edit distance of every item to every document."""
    draw = random.Random(40)
    items = [prose(1000 + i, 15 + i % 45) for i in range(150)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        for _ in range(int(len(words) * share)):
            at, kind = draw.randrange(len(words)), draw.choice(["replace", "insert", "delete"])
            words[at:at + (kind != "insert")] = [] if kind == "delete" else [draw.choice(WORDS)]
        texts.append(" ".join([prose(2000 + i, 30), *words, prose(3000 + i, 30)]))
    own, docs = split_words(pa.array(items)), split_words(pa.array(texts))
    split = lambda words: [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    width = max(map(len, split(docs)))
    regions = np.array([np.pad(d, (0, width - len(d))) for d in split(docs)])
    expected = {(d, i, int(e)) for i, item in enumerate(split(own))
                for d, e in enumerate(decontamination.edit_distances(np.tile(item, (len(texts), 1)), regions)[0]) if e <= int(len(item) * 0.2)}
    found = decontamination.leaked_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    got = {(r.doc_id, r.item_id, r.edits) for r in found.collect()}
    assert len(expected) >= 150 and got <= expected and len(got) >= 0.99 * len(expected)


def test_language_model_prefers_text_like_its_own(documents, texts):
    got = by_id(language_model.language_model_scores(documents, documents.doc_id % 2 == 0))
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    train = Counter(w for i, ws in enumerate(tokens) if i % 2 for w in ws)
    total = sum(train.values())
    for i, words in enumerate(tokens):
        base = sum(np.log10((train[w] + 0.1) / (total + 0.1 * (len(train) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in train for w in words), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert got[0].score > got[0].base_score  # a copy of a training text


def test_language_model_knows_what_follows_a_word(spark):
    """Made-up sentences in which each word has one follower; new ones in that order against the same words in another."""
    draw = random.Random(80)
    ring = [f"{w.strip('.')}{i}" for i, w in enumerate(WORDS[:20])]
    run = lambda at, size: [ring[(at + k) % 20] for k in range(size)]
    rows = [(i, " ".join(run(draw.randrange(20), draw.randrange(5, 15))) + " .") for i in range(200)]
    words = run(3, 18)
    rows += [(1000, " ".join(words) + " ."), (1001, " ".join([words[0], *reversed(words[1:])]) + " .")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(language_model.language_model_scores(docs, docs.doc_id >= 1000))
    assert got[1000].base_score == pytest.approx(got[1001].base_score) and got[1000].score > got[1001].score + 10


def test_quality_is_learnt_from_labels(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! "), i % 2) for i in range(60)] + [(90, None, None), (91, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = by_id(quality.quality_scores(table.select("doc_id", "text"), table.select("doc_id", "quality"), table.doc_id < 30))
    assert all(got[i].predicted == i % 2 for i in range(30, 60)) and got[90].score == got[91].score
    unlabelled = quality.quality_scores(table.select("doc_id", "text"), table.select("doc_id", "quality").filter("quality > 1"))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_fingerprints_follow_edits():
    text = prose(30, 200)
    same, edited, other, empty, null = fingerprints.fingerprint_texts(pa.array([text, text.replace("lo", "li", 3), prose(31, 200), "", None]))
    agree = lambda a, b: sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4))
    assert same == fingerprints.fingerprint_texts(pa.array(["x", text]))[1] and empty == null == ""
    assert agree(same, edited) > 3 * agree(same, other)


def test_urls(spark):
    rows = [("https://WWW.Example.com/en/x?y", "allow", "www.example.com/en/"), ("http://a.example.com/en/", "block", "example.com/en/"),
            ("http://notexample.com", "allow", None), ("http://x.net/fr/1", "block", "net/fr/"), ("http://casino.org/", "block", None),
            ("http://casinos.org/free", "allow", None), ("http://free-bets.org", "block", None), (None, "allow", None), ("casino", "block", None)]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "page_id long, url string")
    got = by_id(url_filter.judge_urls(pages), "page_id")
    assert [(got[i].verdict, got[i].rule) for i in range(len(rows))] == [r[1:] for r in rows]
    assert (got[0].host, got[0].path, got[7].host) == ("www.example.com", "/en/x", "")


def test_archives_round_trip(spark, tmp_path):
    boundary = "a\r\n\r\nWARC/1.1\r\nb\n"
    rows = [(1, "http://a b/", "same"), (2, None, "same"), (3, "u", boundary * 3), (4, "u", "é" * 40_000), (5, "u", None), (5, "u", None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), segment_bytes=1000)
    got = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert all(r.sound for r in got)
    assert {bytes(r.payload).decode() for r in got if r.type == "response"} == {"same", boundary * 3, "é" * 40_000, ""}
    assert [(r.record_id.split(":")[2], r.refers_to.split(":")[2]) for r in got if r.type == "revisit"] == [("1", "2")]


def test_pages_archived_twice_come_back_twice(spark, tmp_path):
    rows = [(page, url, text) for page, text in ((1, "short"), (2, "long " * 1000)) for url in ("http://a", "http://b")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), segment_bytes=1000)
    got = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert all(r.sound and r.type == "response" for r in got)
    assert sorted((int(r.record_id.split(":")[2]), r.url, bytes(r.payload).decode()) for r in got) == rows


def test_packing_keeps_every_token_once(documents, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for r in packing.pack(documents).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert b"".join(p for _, p in sorted(pieces[i])) == ids.tobytes()
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_empty_tables(documents):
    none = documents.limit(0)
    assert substring_dedup.removed_words(none).count() == near_dedup.near_duplicates(none).count() == packing.pack(none).count() == 0
    assert language_model.language_model_scores(none, none.doc_id > 0).count() == 0


def test_chunks_of_texts_lie_in_files_of_a_few(spark, monkeypatch):
    kept, store = [], language_model.stored
    monkeypatch.setattr(language_model, "stored", lambda df, *args: kept.append(store(df, *args)) or kept[-1])
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ka lo mi. "), 450_000).alias("text")).coalesce(1)
    assert language_model.language_model_scores(docs, docs.doc_id < 0, sweeps=2).count() == 3
    assert kept[0].count() == 3  # each text is a chunk of its own
    assert max(r["count"] for r in kept[0].groupBy(F.input_file_name()).count().collect()) <= language_model.CHUNKS_PER_FILE
