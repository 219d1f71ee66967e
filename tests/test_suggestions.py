"""Suggested genres, judged on titles that the model hasn't learned from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from screenlytics.plans.suggestions import suggest_genres

TITLES = "titleNo long, primaryTitle string, alternativeTitles array<string>, genres array<string>"


def test_held_out_genres_are_suggested_better_than_the_commonest(spark, sf001):
    titles = spark.read.parquet(os.path.join(sf001, "archive_titles.parquet"))
    found = suggest_genres(titles, spark.read.parquet(os.path.join(sf001, "archive_credits.parquet"))).persist()
    assert found.count() == titles.count() and found.where("suggested is null or size(suggested) = 0").isEmpty()
    commonest = found.where("not held_out").select(F.explode("genres").alias("g")).groupBy("g").count().orderBy(F.desc("count")).first()["g"]
    first, plain, right, suggested, true = found.where("held_out").agg(
        F.avg(F.array_contains("genres", F.get("suggested", F.lit(0))).cast("int")),
        F.avg(F.array_contains("genres", commonest).cast("int")),
        *(F.sum(F.size(c)) for c in (F.array_intersect("genres", "suggested"), F.col("suggested"), F.col("genres"))),
    ).first()
    found.unpersist()
    assert first > 1.5 * plain, (first, plain)
    assert 2 * right / (suggested + true) > plain, (right, suggested, true)


def test_odd_titles_get_a_defined_suggestion(spark):
    """Made-up titles: nulls, blanks, and a catalog without genres."""
    rows = [(i, f"Laser Robot {i}", None, ["Sci-Fi"]) for i in range(20)] + [(20 + i, "Kiss", ["Love"], ["Romance", "Romance"]) for i in range(60)]
    rows += [(100, "Robot", [None, "laser"], None), (101, None, None, None), (102, " ", [], []), (103, "love", None, [None])]
    titles, credits = spark.createDataFrame(rows, TITLES), spark.createDataFrame([(100, None), (None, 1), (102, 5)], "titleNo long, personNo long")
    found = {r.titleNo: r.suggested for r in suggest_genres(titles, credits).collect()}
    assert len(found) == len(rows)
    assert (found[100], found[101], found[102], found[103]) == (["Sci-Fi"], ["Romance"], ["Romance"], ["Romance"])
    assert [r.suggested for r in suggest_genres(titles.where("titleNo in (100, 102)"), credits).collect()] == [None, None]
    assert suggest_genres(titles.limit(0), credits).collect() == []
