"""Toxicity scores, judged on documents whose labels were held back. All texts and words are made up for the tests."""

from __future__ import annotations

import random

from screenlytics.llm.toxicity import measures, score_toxicity

SYLLABLES = ("ka", "lo", "mi", "té", "ra", "su", "ne", "vo")
BAD = ["zorgak", "wuffel", "grimpo"]


def _documents(n: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    found = []
    for i in range(n):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(10, 80))]
        toxic = int(i % 5 == 0)
        for _ in range(rng.randint(1, 3) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(BAD))
        found.append((i, " ".join(words), toxic))
    return found


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rows = _documents(900, 1)
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows] + [(1000, None, "x"), (1001, "", "x"), (5, rows[5][1], "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 3] + [(None, 1), (7, None), (5000, 1)], "doc_id long, toxic int")
    found = score_toxicity(docs, labels, str(tmp_path)).collect()
    assert len(found) == len(rows) + 3 and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    wrong = [i for i, _, toxic in rows if i % 3 == 0 and (scores[i] >= 0.7) != toxic]
    assert len(wrong) <= 3 and scores[1000] == scores[1001] < 0.5


def test_labels_that_are_missing_or_all_alike(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(docs, labels, f"{tmp_path}/a").collect()} == {1.0}
    assert {r.score for r in score_toxicity(docs, labels.limit(0), f"{tmp_path}/b").collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels, f"{tmp_path}/c").collect() == []


def test_measures_see_through_disguises_and_second_persons():
    lexicon = {"zorgak": 0.9}
    plain, disguised, far = (measures(t, lexicon) for t in ("You zorgak!", "a z0rg@k", "one zorgak two three four you"))
    assert plain[0] == 0.9 and plain[6] > 0 == far[6]
    assert disguised[0] == 0 and disguised[7] == 0.9
