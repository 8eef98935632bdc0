"""Graph jobs: components against union-find, search edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from weft.operators.graph import page_rank


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "user_id bigint, follower_id bigint")


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    return {v: min(ms) for ms in members.values() for v in ms}


def _python_bfs(pairs, source):
    out = {}
    for a, b in pairs:
        if a != b:
            out.setdefault(a, set()).add(b)
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for v in frontier:
            for w in out.get(v, ()):
                if w not in dist:
                    dist[w] = dist[v] + 1
                    nxt.append(w)
        frontier = nxt
    return dist


def test_bfs_splits_hub_edges_over_salts(spark):
    from weft.operators.graph import bfs

    # made-up graph: hub 1 points at 300 vertices, hub 5 at 40, a chain
    # leads on from some of them, and there are repeats and a cycle back
    pairs = [(1, 100 + i) for i in range(300)] + [(5, 500 + i) for i in range(40)]
    pairs += [(100 + i, 1000 + i) for i in range(0, 300, 3)] + [(1000, 5), (540 - 1, 1), (1, 100)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    want = _python_bfs(pairs, 1)
    for hub_edges in (7, 1_000_000):
        got = {r.vertex: r.distance for r in bfs(edges, 1, hub_edges=hub_edges).collect()}
        assert got == want


def _exact_ranks(pairs, damping=0.85):
    """The ranks of (user, follower) pairs, by solving their equations."""
    index = {v: i for i, v in enumerate(sorted({v for pair in pairs for v in pair}))}
    n = len(index)
    moves = np.zeros((n, n))
    for user, follower in {(u, f) for u, f in pairs if u != f}:
        moves[index[user], index[follower]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))
    return {v: ranks[i] for v, i in index.items()}


def _assert_ranks(found, want):
    assert found.keys() == want.keys()
    assert all(abs(found[v] / want[v] - 1) < 1e-3 for v in want)
    assert abs(sum(found.values()) - 1) < 1e-9


def test_pagerank_of_chains_hubs_and_lone_users(spark):
    # made-up graph: a chain of 40, a hub that 30 users follow and that follows
    # them all, a user who follows only itself, a repeated edge
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 131)]
    pairs += [(i, 100) for i in range(101, 131)] + [(500, 500), (0, 1)]
    found = page_rank(_edges(spark, pairs).selectExpr("follower_id AS src", "user_id AS dst"), hub_edges=7)
    _assert_ranks({r.vertex: r.rank for r in found.collect()}, _exact_ranks(pairs))


def test_pagerank_of_no_edges_is_empty(spark):
    assert page_rank(spark.createDataFrame([], "src bigint, dst bigint")).collect() == []
