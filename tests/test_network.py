"""Route-network jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from contrail.plans import network
from contrail.sources.tables import flights as read_flights


@pytest.fixture(scope="module")
def small_flights(spark, small_dir):
    return read_flights(spark, small_dir)


@pytest.fixture(scope="module")
def routes(small_flights):
    rows = small_flights.select("origin", "dest").collect()
    nodes = {x for r in rows for x in r if x is not None}
    weights = defaultdict(int)
    for r in rows:
        if r.origin is not None and r.dest is not None:
            weights[(r.origin, r.dest)] += 1
    return nodes, weights


def test_hop_distance(small_flights, routes):
    nodes, weights = routes
    adj = defaultdict(set)
    for a, b in weights:
        adj[a].add(b)
    want = {}
    for s in nodes:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        want.update({(s, t): d for t, d in dist.items() if t != s})
    got = {(r.from_airport, r.to_airport): r.hops for r in network.hop_distance_table(small_flights).collect()}
    assert got == want


def test_components(small_flights, routes):
    nodes, weights = routes
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in weights:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = {r.airport: r.component for r in network.airport_components(small_flights).collect()}
    assert got == want


def test_pagerank(small_flights, routes):
    nodes, weights = routes
    names = sorted(nodes)
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, p / np.where(out > 0, out, 1), 0.0)
        new = 0.15 / n + 0.85 * (m @ spread + p[out == 0].sum() / n)
        if np.abs(new - p).max() < 1e-16:
            break
        p = new
    got = {r.airport: r.score for r in network.airport_scores(small_flights).collect()}
    assert set(got) == set(names)
    for name in names:
        assert got[name] == pytest.approx(p[idx[name]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
