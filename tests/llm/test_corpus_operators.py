"""Operators that hold a corpus against itself or others, compared with brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from screenlytics.llm import jobs, quality, repeated_text
from screenlytics.llm.components import connected_components
from screenlytics.llm.contamination import contamination
from screenlytics.llm.near_duplicates import near_duplicate_groups
from screenlytics.llm.quality import classify, count_grams, known_documents
from screenlytics.llm.repeated_text import remove_repeats
from screenlytics.llm.search import top_k

DOCS = "doc_id long, text string, lang string, n_shingles int"
WORDS = [a + b for a in ("ka", "lo", "mi", "té", "ra", "su") for b in ("n", "ra", "l", "s", "to", "", "vi")]


def _texts(seed: int, n: int = 60) -> list[str | None]:
    """Random texts with copies, edited copies, shared passages and odd ones."""
    rng = random.Random(seed)
    some = lambda k: [rng.choice(WORDS) for _ in range(k)]
    shared, out = some(120), [None, "", " \n", "one", "One", "x y", "same text", "same text"]
    for _ in range(n):
        words = some(rng.randint(1, 150))
        if rng.random() < 0.3:
            words += shared[rng.randint(0, 30) :]
        out.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 3])):
            edited = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 15)):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            out.append(" ".join(edited))
    return out


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)], DOCS).repartition(3)


def test_near_duplicates_match_all_pairs(spark, tmp_path):
    texts = _texts(1)
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicate_groups(_frame(spark, texts), str(tmp_path), width=2).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), g, g == i) for i, g in enumerate(group)}


def test_components_close_long_chains(spark):
    edges = [(i, i + 1) for i in range(1, 300)] + [(1000, 1001), (5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 301)} | {1001: 1000}


def test_repeats_match_all_windows(spark, tmp_path):
    # What the last text repeats lies across the place where long texts are split over tasks.
    long = " ".join(map(str, range(2000)))
    texts, length = [*_texts(2, 30), "ab" * 300, long, f"({long[4000:4250]})"], 100
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = set()
    for n, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        expected.add((n, len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    for batches in (1, 5):
        found = remove_repeats(_frame(spark, texts), f"{tmp_path}/{batches}", length, batches).drop("kept_text", "others")
        assert {tuple(r) for r in found.collect()} == expected


def test_repeated_runs_of_words_match_all_windows(spark, tmp_path):
    texts, length, words = [*_texts(6, 30), "ab" * 300, "a b " * 40, "x" + "a b " * 9], 90, 12
    data = [(t or "").encode() for t in texts]
    windows = []
    for d in data:
        found = [m.span() for m in re.finditer(rb"\S+", d)]
        ends = [min([b + length, *[e for a, e in found if a >= b][words - 1 : words]]) for b in range(len(d))]
        windows.append([(b, e) for b, e in enumerate(ends) if e <= len(d)])
    seen = Counter(d[b:e] for d, some in zip(data, windows) for b, e in some)
    expected = {}
    for n, (d, some) in enumerate(zip(data, windows)):
        gone = np.zeros(len(d), bool)
        for b, e in some:
            gone[b:e] |= seen[d[b:e]] > 1
        expected[n] = hashlib.sha256(bytes(np.frombuffer(d, np.uint8)[~gone])).hexdigest()
    found = remove_repeats(_frame(spark, texts), str(tmp_path), length, words=words).collect()
    assert {r.doc_id: r.kept_sha256 for r in found} == expected


def test_repeats_are_compared_in_shares(spark, tmp_path, monkeypatch):
    places, runs = [], repeated_text._runs
    monkeypatch.setattr(repeated_text, "_runs", lambda starts: places.append(starts.count()) or runs(starts))
    remove_repeats(_frame(spark, _texts(2)), str(tmp_path), 300, batches=4)
    assert len(places) == 4 and max(places) < 0.6 * sum(places)


def test_the_pipeline_takes_out_passages_of_51_short_words(spark):
    words = [f"w{i}" for i in range(51)]
    texts = [" ".join(["one", *words, "two"]), " ".join(["four", *words, "three"]), " ".join(["five", *words[1:], "six"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in corpus_pipeline.texts_without_repeats(spark, docs, "").collect()}
    assert left == {0: ["one", "two"], 1: ["four", "three"], 2: texts[2].split()}


def test_repeats_leave_other_columns_and_unchanged_texts(spark, tmp_path):
    rows = [(1, "a" * 30 + "bcd", "x"), (2, None, None), (3, "", "y"), (4, "short", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes string")
    found = remove_repeats(docs, f"{tmp_path}/repeats", 20, carried=["n_bytes"])
    assert sorted(found.select("doc_id", "kept_text", "others.n_bytes").collect()) == [(1, "bcd", "x"), (2, None, None), (3, "", "y"), (4, "short", "z")]


def test_repeated_passages_come_with_the_text_that_is_left(spark, tmp_path):
    passage = " ".join(map(str, range(200)))
    _frame(spark, [f"one {passage}", f"two {passage}", "three"]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_bytes, r.text) for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    assert found == {0: (len(passage) + 4, "one"), 1: (len(passage) + 4, "two"), 2: (5, "three")}


def test_contamination_matches_all_windows(spark, tmp_path):
    texts = [*_texts(3), "A short-item, HERE", "É short item here"]
    items = [(1, texts[12]), (2, "short ITEM here"), (10, " ".join((texts[20] or "").split()[:20])), (3, None), (4, "--"), (1, texts[12])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = set()
    for n, text in enumerate(texts):
        w, hit, names = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            size = min(13, len(p))
            windows = {tuple(p[i : i + size]) for i in range(len(p) - size + 1)} if p else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(str(item))
        expected.add((n, len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)))
    found = contamination(_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), str(tmp_path))
    assert {tuple(r) for r in found.collect()} == expected
    assert [folder.name for folder in tmp_path.iterdir()] == ["found"], "the index is larger than the corpus"


def test_all_documents_are_clean_without_a_benchmark(spark, tmp_path):
    found = contamination(_frame(spark, ["one two", "", None]), spark.createDataFrame([], "item_id long, text string"), str(tmp_path))
    assert {(r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in found.collect()} == {(0, 2, 0, False), (1, 0, 0, False), (2, 0, 0, False)}


def test_top_k_matches_a_full_sort(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(150, 8)).astype("f4")]
    vectors[20:60] = [vectors[0]] * 40
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200, None), (201, [1.0, None] * 4), (202, [float("nan")] * 8), (203, [])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, 10, str(tmp_path))
    x = np.floor(1024 * np.array(vectors, "f8")).astype("i8")
    expected = set()
    for q in (0, 50, 100):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != q][:10]
        expected |= {(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_rejected_words_are_told_apart(spark, tmp_path):
    rng = random.Random(5)
    bad = ["wugfob", "zixquo"]
    rows, labels = [(900, None, None), (901, "", "xx")], []
    for i in range(300):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 60))]
        if i % 6 == 0:
            words[rng.randrange(len(words))] = rng.choice(bad)
        rows.append((i, " ".join(words), rng.choice(["en", "fr"])))
        if i < 200:  # the others are held out
            labels.append((i, 1, int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labelled = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in classify(docs, labelled, f"{tmp_path}/a").collect()}
    assert kept == {i: not (i < 300 and i % 6 == 0) for i, _, _ in rows}
    assert all(r.kept for r in classify(docs, labelled.limit(0), f"{tmp_path}/b").collect())


def test_ordinary_words_again_and_again_are_rejected(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(WORDS) for _ in range(40)) for _ in range(100)]
    docs = _frame(spark, [*texts, " ".join(texts[0].split()[:4] * 50)])
    labels = spark.createDataFrame([(i, int(i > 4), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in classify(docs, labels, str(tmp_path)).collect() if not r.kept} == {100}


def test_large_models_keep_every_n_gram(spark, tmp_path, monkeypatch):
    texts = [*_texts(7), "日本語 ünï"]
    docs = _frame(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(0, len(texts), 2)], "doc_id long, quality int, toxic int")
    sent = {r.doc_id: r for r in classify(docs, labels, f"{tmp_path}/sent").collect()}
    monkeypatch.setattr(quality, "SENT_GRAMS", 100)
    monkeypatch.setattr(quality, "CHUNK_CHARS", 5_000)
    joined = {r.doc_id: r for r in classify(docs, labels, f"{tmp_path}/joined").collect()}
    assert sent.keys() == joined.keys() == set(range(len(texts)))
    for i, r in sent.items():
        assert np.allclose(r[2:5], joined[i][2:5]) and r.kept == joined[i].kept


def test_every_label_counts(spark):
    docs = spark.range(1_200_000).selectExpr("id doc_id", "if(id % 2 = 0, 'a', 'b') text")
    counts = count_grams(docs, known_documents(docs.selectExpr("doc_id", "1 quality", "doc_id % 2 toxic")))
    assert {r.n for r in counts.where(F.col("gram").bitwiseAND(4095).isin(97, 98)).collect()} == {600_000}
