"""Operators compared with brute-force Python versions on small built inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from screenlytics.operators.lists import explode_list, sorted_pairs
from screenlytics.operators.pairs import group_stars, weighted_member_pairs
from screenlytics.operators.ranking import first_per_group, percent_rank_rows, rank_rows, top_k_per_group
from screenlytics.operators.graph import connected_components
from screenlytics.operators.similar_sets import similar_sets


def brute_rank(scores, dense=False):
    present = [s for s in scores if s is not None]
    out = []
    for s in scores:
        if s is None:
            out.append(1 + (len(set(present)) if dense else len(present)))
        else:
            better = [x for x in present if x > s]
            out.append(1 + (len(set(better)) if dense else len(better)))
    return out


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_global_rank_matches_brute_force(spark, dense, buckets):
    rng = random.Random(7)
    scores = [rng.choice([None, 1.5, 2.0, 2.0, 3.25, 9.0]) if i % 5 else rng.random() for i in range(300)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id int, score double")
    got = dict(rank_rows(df, "score", dense=dense, buckets=buckets).select("id", "rank").collect())
    expected = brute_rank(scores, dense)
    assert [got[i] for i in range(len(scores))] == expected


def test_partitioned_rank_and_percent_rank(spark):
    rows = [("a", 10), ("a", 20), ("a", 20), ("a", 30), ("b", 5)]
    df = spark.createDataFrame(rows, "k string, v int")
    ranked = sorted(rank_rows(df, "v", ["k"]).select("k", "v", "rank").collect())
    assert [tuple(r) for r in ranked] == [("a", 10, 4), ("a", 20, 2), ("a", 20, 2), ("a", 30, 1), ("b", 5, 1)]
    pct = sorted(percent_rank_rows(df, "v", ["k"]).select("k", "v", "percentile").collect())
    assert [r["percentile"] for r in pct] == [0.0, 1 / 3, 1 / 3, 1.0, 0.0]


def test_top_k_and_first_per_group(spark):
    df = spark.createDataFrame([("g", i, i % 3) for i in range(10)] + [("h", 1, None)], "g string, id int, v int")
    top = top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], 2)
    assert sorted((r["g"], r["id"]) for r in top.collect()) == [("g", 2), ("g", 5), ("h", 1)]
    first = first_per_group(df, ["g"], [F.col("v").isNull(), -F.col("v"), F.col("id")], ["id"])
    assert sorted(tuple(r) for r in first.collect()) == [("g", 2), ("h", 1)]


def test_sorted_pairs_match_combinations(spark):
    lists = [["C", "A", "B"], ["A", "A"], ["X"], [], ["b", "a", "c", "a"]]
    df = spark.createDataFrame([(sorted(x),) for x in lists], "g array<string>")
    got = Counter(tuple(r) for r in sorted_pairs(df, "g", "a", "b").collect())
    expected = Counter(p for x in lists for p in itertools.combinations(sorted(x), 2))
    assert got == expected


def test_explode_list_keeps_empty_elements_and_positions(spark):
    df = spark.createDataFrame([("t1", "a,,b"), ("t2", None)], "id string, l string")
    got = sorted(tuple(r) for r in explode_list(df, "l", "e", "pos").collect())
    assert got == [("t1", 1, "a"), ("t1", 2, ""), ("t1", 3, "b")]


def test_weighted_member_pairs_equal_all_row_pairs(spark):
    rng = random.Random(3)
    rows = [(f"t{rng.randrange(6)}", f"n{rng.randrange(8)}") for _ in range(80)]
    df = spark.createDataFrame(rows, "g string, m string")
    got = {(r["a"], r["b"]): r["w"] for r in weighted_member_pairs(df, "g", "m", "a", "b", "w").collect()}
    expected = Counter()
    for (g1, m1), (g2, m2) in itertools.product(rows, rows):
        if g1 == g2 and m1 < m2:
            expected[(m1, m2)] += 1
    assert got == dict(expected)


def test_components_from_stars_match_union_find(spark):
    rng = random.Random(11)
    members = [(f"g{rng.randrange(30)}", f"n{rng.randrange(60):02d}") for _ in range(90)]
    df = spark.createDataFrame(members, "g string, m string")
    nodes = df.select(F.col("m").alias("node")).distinct()
    comps = dict(connected_components(nodes, group_stars(df, "g", "m")).collect())
    parent = {m: m for _, m in members}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    groups = {}
    for g, m in members:
        groups.setdefault(g, []).append(m)
    for ms in groups.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    by_root = {}
    for m in parent:
        by_root.setdefault(find(m), []).append(m)
    expected = {m: min(ms) for ms in by_root.values() for m in ms}
    assert comps == expected


def test_long_chain_converges(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(120)], "src string, dst string")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst"))
    comps = connected_components(nodes, edges)
    assert comps.select("component").distinct().collect()[0][0] == "n000"
    assert comps.count() == 121


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("buckets", [1, 4])
def test_partitioned_rank_matches_brute_force(spark, dense, buckets):
    rng = random.Random(19)
    rows = [(i, rng.choice("abc"), rng.choice([None, 1, 2, 2, 3, 5, 8, 8, 13])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, k string, v int")
    got = dict(rank_rows(df, "v", ["k"], dense=dense, buckets=buckets).select("id", "rank").collect())
    for key in "abc":
        members = [r for r in rows if r[1] == key]
        expected = brute_rank([r[2] for r in members], dense)
        assert [got[r[0]] for r in members] == expected


@pytest.mark.parametrize("percent", [50, 67, 80, 100])
def test_similar_sets_match_all_pairs(spark, percent):
    """Made-up sets of which nearly all hold one member, with copies and near copies."""
    rng = random.Random(percent)
    sets = {f"s{i:03d}": set(rng.sample(range(60), rng.randint(1, 8))) | ({99} if rng.random() < 0.9 else set()) for i in range(80)}
    for i in range(80, 160):
        sets[f"s{i:03d}"] = set(rng.choice(list(sets.values()))) ^ set(rng.sample(range(60), rng.randint(0, 2)))
    rows = [(key, m) for key, members in sets.items() for m in members for _ in range(rng.choice([1, 1, 2]))] + [(None, 1), ("s000", None)]
    found = similar_sets(spark.createDataFrame(rows, "key string, m int"), "key", "m", percent, least_size=2).collect()
    expected = {
        (a, b, len(x & y), len(x | y))
        for a, x in sets.items() for b, y in sets.items()
        if a < b and min(len(x), len(y)) > 1 and 100 * len(x & y) >= percent * len(x | y)
    }
    assert len(found) == len(expected) > 10 and {tuple(r) for r in found} == expected


def test_similar_sets_deal_rows_by_number(spark, monkeypatch):
    """A task gets few rows however small they are, so its memory doesn't grow with the table."""
    monkeypatch.setattr("screenlytics.operators.similar_sets.ROWS_PER_TASK", 200, raising=False)
    frames, kept = type(spark.range(1)), []
    checkpoint = frames.checkpoint
    monkeypatch.setattr(frames, "checkpoint", lambda df: kept.append(checkpoint(df)) or kept[-1])
    sets = spark.range(1000).select("id", F.explode(F.array(F.lit(-1), "id", F.col("id") + 1, F.col("id") + 2)).alias("m"))
    assert similar_sets(sets, "id", "m", 60).count() == 999
    assert max(r["count"] for r in kept[0].groupBy(F.spark_partition_id()).count().collect()) < 600
