"""Graph queries against brute-force versions over the whole small tables."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from screenlytics.catalog import load_catalog
from screenlytics.operators.graph import pagerank
from screenlytics.plans import graphs


def _costar_adjacency(cat):
    members = graphs.cast_members(cat).collect()
    by_title = collections.defaultdict(set)
    for r in members:
        by_title[r["tconst"]].add(r["nconst"])
    adj = collections.defaultdict(set)
    for people in by_title.values():
        for a in people:
            adj[a] |= people - {a}
    return {r["nconst"] for r in members}, adj


def _components(nodes, adj):
    label = {}
    for start in sorted(nodes):
        if start in label:
            continue
        stack, seen = [start], {start}
        while stack:
            u = stack.pop()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        for n in seen:
            label[n] = (min(seen), len(seen))
    return label


@pytest.fixture(params=["sf0001", "odd"])
def catalog(request, spark):
    return load_catalog(spark, request.getfixturevalue(request.param))


def test_costar_components(catalog):
    nodes, adj = _costar_adjacency(catalog)
    got = {r["nconst"]: (r["component"], r["size"]) for r in graphs.costar_components(catalog).collect()}
    assert got == _components(nodes, adj)


def test_costar_distance_from_default_and_missing_source(catalog):
    nodes, adj = _costar_adjacency(catalog)
    source = graphs.DEFAULT_SOURCE
    expected = {}
    if source in nodes:
        expected = {source: 0}
        queue = collections.deque([source])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in expected:
                    expected[v] = expected[u] + 1
                    queue.append(v)
    got = {r["nconst"]: r["hops"] for r in graphs.costar_distance(catalog).collect()}
    assert got == expected
    assert graphs.costar_distance(catalog, source="nm_not_a_node").count() == 0


def test_costar_pagerank_solves_the_rank_equations(catalog):
    nodes, adj = _costar_adjacency(catalog)
    scored = sorted(n for n in nodes if adj[n])
    index = {n: i for i, n in enumerate(scored)}
    d = 0.85
    m = np.zeros((len(scored), len(scored)))
    for u in scored:
        for v in adj[u]:
            m[index[v], index[u]] = 1.0 / len(adj[u])
    exact = np.linalg.solve(np.eye(len(scored)) - d * m, np.full(len(scored), (1 - d) / len(scored)))
    got = {r["nconst"]: r["score"] for r in graphs.costar_pagerank(catalog).collect()}
    assert set(got) == set(scored)
    assert max(abs(got[n] - exact[index[n]]) / exact[index[n]] for n in scored) < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_director_writer_reach(catalog):
    adj = collections.defaultdict(set)
    nodes = set()
    for r in catalog.crew.collect():
        ids = (r["directors"].split(",") if r["directors"] else []) + (r["writers"].split(",") if r["writers"] else [])
        nodes.update(ids)
        for a in ids:
            adj[a] |= set(ids) - {a}
    got = {r["nconst"]: (r["component"], r["size"]) for r in graphs.director_writer_reach(catalog).collect()}
    assert got == _components(nodes, adj)


def test_ranks_of_a_hub_and_its_chain_take_few_rounds(spark, monkeypatch):
    links = [(0, i) for i in range(1, 200)] + [(i, i + 1) for i in range(199, 260)] + [(1, 0), (5, 5)]
    edges = spark.createDataFrame(links, "src long, dst long")
    frame, rounds = type(edges), []
    save = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: rounds.append(1) or save(df, *args))
    scores = {r["node"]: r["score"] for r in pagerank(edges).collect()}
    neighbours = collections.defaultdict(set)
    for a, b in links:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    for node, score in scores.items():
        assert score == pytest.approx(0.15 / 261 + 0.85 * sum(scores[u] / len(neighbours[u]) for u in neighbours[node]), rel=1e-3)
    assert len(scores) == 261 and sum(scores.values()) == pytest.approx(1)
    assert len(rounds) < 40
