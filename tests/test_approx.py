"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from screenlytics.catalog import load_catalog
from screenlytics.plans import approx
from screenlytics.plans.relations import distinct_title_genres


def test_distinct_performers_within_five_percent(spark, sf001):
    cat = load_catalog(spark, sf001)
    got = {r["startYear"]: r["performers"] for r in approx.approx_yearly_distinct_performers(cat).collect()}
    exact = (
        cat.principals.where(F.col("category").isin("actor", "actress"))
        .join(cat.titles.where(F.col("startYear").isNotNull()).select("tconst", "startYear"), "tconst")
        .groupBy("startYear").agg(F.count_distinct("nconst").alias("n")).collect()
    )
    assert set(got) == {r["startYear"] for r in exact}
    for r in exact:
        assert abs(got[r["startYear"]] - r["n"]) <= 0.05 * r["n"]


def test_vote_quantiles_within_rank_tolerance(spark, sf001):
    cat = load_catalog(spark, sf001)
    rated = cat.titles.select("tconst", "genres").join(
        cat.ratings.where(F.col("numVotes").isNotNull()).select("tconst", "numVotes"), "tconst"
    )
    values = {}
    for r in distinct_title_genres(rated).collect():
        values.setdefault(r["genre"], []).append(r["numVotes"])
    for r in approx.approx_vote_quantiles_by_genre(cat).collect():
        xs = sorted(values[r["genre"]])
        n = len(xs)
        assert r["titles"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_credit_people_thresholds(spark, sf001):
    cat = load_catalog(spark, sf001)
    total = cat.principals.count()
    counts = {r["nconst"]: r["count"] for r in cat.principals.groupBy("nconst").count().collect()}
    got = {r["nconst"]: r["credits"] for r in approx.approx_heavy_credit_people(cat).collect()}
    for person, n in counts.items():
        if n >= 0.001 * total:
            assert person in got
        if n < 0.0005 * total:
            assert person not in got
    for person, n in got.items():
        assert abs(n - counts[person]) <= 0.0005 * total
