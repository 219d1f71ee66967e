"""Records of one person are found among namesakes. Names, people and credits are made up or split for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from screenlytics.plans.namesakes import resolve_namesakes

PEOPLE = "personNo long, primaryName string, birthYear int, knownForTitles array<long>"
CREDITS = "titleNo long, personNo long"


def _pairs(found, key: str) -> set[tuple]:
    groups: dict = {}
    for row in found:
        groups.setdefault(row[key], []).append(row.personNo)
    return {(a, b) for members in groups.values() for a in members for b in members if a < b}


def test_people_split_on_purpose_are_put_together_again(spark, sf001):
    """Archived people get new names, each held by about 3.3 records as in the archive, and a third are split into two records."""
    people = spark.read.parquet(os.path.join(sf001, "archive_people.parquet")).select("personNo", "birthYear")
    credits = spark.read.parquet(os.path.join(sf001, "archive_credits.parquet")).select("titleNo", "personNo").distinct()
    drawn = lambda n, *columns: F.pmod(F.xxhash64(*columns), F.lit(n))
    split = drawn(3, "personNo", F.lit("split")) == 0
    owned = credits.join(people, "personNo").withColumn("record", F.when(split & (drawn(2, "personNo", "titleNo") == 0), -F.col("personNo")).otherwise(F.col("personNo")))
    # Both records of a split person may be known for titles credited to either.
    known = owned.where(drawn(2, "titleNo", F.lit("known")) == 0).groupBy("personNo").agg(F.collect_list("titleNo").alias("knownForTitles"))
    records = people.select("*", F.explode(F.when(split, F.array("personNo", -F.col("personNo"))).otherwise(F.array("personNo"))).alias("record"))
    named = records.join(known, "personNo", "left").select(
        F.col("record").alias("personNo"), F.concat(F.lit("Name "), drawn(people.count() * 2 // 5, "personNo")).alias("primaryName"), "birthYear", "knownForTitles", F.col("personNo").alias("truth")
    ).persist()
    found = resolve_namesakes(named.drop("truth"), owned.select("titleNo", F.col("record").alias("personNo")))
    true, told = _pairs(named.collect(), "truth"), _pairs(found.collect(), "person")
    # Nothing but the name ties the records of people without a birth year and known titles.
    tied = _pairs(named.where("birthYear is not null or knownForTitles is not null").collect(), "truth")
    named.unpersist()
    assert len(tied) > 150
    assert len(tied & told) >= 0.8 * len(tied), (len(tied & told), len(tied), len(true))
    assert len(true & told) >= 0.9 * len(told), (len(true & told), len(true), len(told))


def test_odd_records_stand_alone(spark):
    people = spark.createDataFrame([(1, None, 1950, [7]), (2, None, 1950, [7]), (3, " ", None, None), (4, "Ada  Lin", 1960, [9]), (4, "Ada  Lin", 1960, [9]), (5, "ada lin ", None, None), (None, "Ada Lin", 1960, None)], PEOPLE)
    credits = spark.createDataFrame([(9, 5), (9, 5), (None, 4), (9, None)], CREDITS)
    found = {tuple(r) for r in resolve_namesakes(people, credits).collect()}
    assert {r for r in found if r[0] < 4} == {(1, 1, 1), (2, 2, 1), (3, 3, 1)}
    assert {r[0] for r in found} == {1, 2, 3, 4, 5}
    assert resolve_namesakes(people.limit(0), credits.limit(0)).collect() == []
