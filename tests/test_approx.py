"""Approximate statistics stay within their stated error against exact answers."""

from __future__ import annotations

from collections import defaultdict

import pytest

from contrail.plans import delays
from contrail.sources.tables import flights as read_flights


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, which):
    flights = read_flights(spark, request.getfixturevalue(which))
    values = defaultdict(list)
    for r in flights.select("airline", "arr_delay").collect():
        if r.airline is not None and r.arr_delay is not None:
            values[r.airline].append(r.arr_delay)
    got = delays.carrier_arrival_quantiles(flights).collect()
    assert {r.carrier for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.carrier])
        n = len(xs)
        assert r.flights == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions, (r.carrier, q, v)
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_flights_estimate(spark, request, which):
    flights = read_flights(spark, request.getfixturevalue(which))
    exact = defaultdict(set)
    for r in flights.select("origin", "dep_date", "airline", "number").collect():
        if all(x is not None for x in r):
            exact[r.origin].add((r.dep_date, r.airline, r.number))
    got = {r.airport: r.distinct_flights for r in delays.distinct_flights_estimate(flights).collect()}
    assert set(got) == set(exact)
    for airport, keys in exact.items():
        c = len(keys)
        if c <= 100:
            assert got[airport] == c
        else:
            assert abs(got[airport] - c) <= 0.05 * c


def test_distinct_flights_large_group(spark):
    # Made-up flights: 50,000 distinct flights from one airport, each repeated twice.
    rows = spark.range(100000).selectExpr(
        "'AAA' AS origin", "date_add(DATE'2008-01-01', CAST(id % 25000 % 365 AS INT)) AS dep_date",
        "concat('C', CAST(id % 25000 % 7 AS STRING)) AS airline", "CAST(id % 50000 AS INT) AS number")
    got = delays.distinct_flights_estimate(rows).first()["distinct_flights"]
    assert abs(got - 50000) <= 0.05 * 50000
