"""Twelve hand-written flights with known answers.

The rows are made up for this test: ties, departures at exactly noon, missing
delays, a round trip and a year boundary.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from contrail.plans import rankings
from contrail.plans.rankings import rank_by_airport
from contrail.schema import FLIGHT_TABLE_SCHEMA
from contrail.sources.rank_dumps import read_ranking_text

# Made-up flights: day, date, carrier, number, origin, dest, dep time, dep delay, arr time, arr delay.
GOLDEN_LINES = [
    "2,2008-01-01,AA,1,ORD,JFK,0800,5,1100,10",
    "2,2008-01-01,UA,2,ORD,JFK,0900,-2,1200,-5",
    "2,2008-01-01,DL,3,ORD,JFK,1159,0,1500,-5",
    "2,2008-01-01,AA,4,ORD,JFK,1200,1,1500,-30",
    "2,2008-01-01,WN,5,ORD,JFK,0700,false,1000,false",
    "2,2008-01-01,UA,6,ORD,LAX,0600,40,0900,false",
    "4,2008-01-03,AA,7,JFK,LAX,1300,10,1600,20",
    "4,2008-01-03,DL,8,JFK,LAX,1800,3,2100,2",
    "4,2008-01-03,UA,9,JFK,ORD,1201,7,1400,0",
    "4,2008-01-03,UA,10,JFK,SFO,1200,0,1500,-9",
    "2,2008-12-30,AA,11,LAX,SFO,0900,2,1030,1",
    "4,2009-01-01,AA,12,SFO,ORD,1500,4,2100,3",
]


def _typed(line: str):
    f = [None if v == "false" else v for v in line.split(",")]
    def num(v, t):
        return None if v is None else t(v)
    return (num(f[0], int), dt.date.fromisoformat(f[1]), f[2], num(f[3], int), f[4], f[5],
            num(f[6], int), num(f[7], float), num(f[8], int), num(f[9], float))


@pytest.fixture(scope="module")
def flights(spark):
    return spark.createDataFrame([_typed(x) for x in GOLDEN_LINES], FLIGHT_TABLE_SCHEMA)


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(f"/otp/flights_200801_0", i + 1, x) for i, x in enumerate(GOLDEN_LINES)]
                                 + [("/otp/stats_200801.txt", 1, "summary,12,rows,ok")],
                                 "path string, line_no long, line string")


def test_busiest_airports(flights):
    got = [(r.rank, r.airport, r.flights) for r in rankings.rank_busiest_airports(flights).collect()]
    assert sorted(got) == [(1, "JFK", 9), (2, "ORD", 8), (3, "LAX", 4), (4, "SFO", 3)]


def test_carrier_rank_uses_complete_rows(flights):
    got = {r.carrier: (r.rank, r.mean_arr_delay) for r in rankings.rank_carriers_by_arrival_delay(flights).collect()}
    assert got["UA"][0] == 1 and got["UA"][1] == pytest.approx(-14 / 3)
    assert got["DL"] == (2, pytest.approx(-1.5))
    assert got["AA"] == (3, pytest.approx(0.8))
    assert "WN" not in got


def test_carriers_by_airport_from_lines(lines):
    got = {r.airport: r.carrier_rank for r in rank_by_airport(lines, "carrier").collect()}
    assert got == {"ORD": ["DL", "AA", "UA"], "JFK": ["DL", "UA", "AA"], "LAX": ["AA"], "SFO": ["AA"]}


def test_unfiltered_ranks_carriers_without_delay_first(lines):
    got = {r.airport: r.carrier_rank for r in rank_by_airport(lines, "carrier", unfiltered=True).collect()}
    assert got["ORD"] == ["WN", "DL", "AA", "UA"]


def test_destinations_by_airport_from_lines(lines):
    got = {r.airport: r.destination_rank for r in rank_by_airport(lines, "destination").collect()}
    assert got == {"ORD": ["JFK", "LAX"], "JFK": ["SFO", "LAX", "ORD"], "LAX": ["SFO"], "SFO": ["ORD"]}


def test_route_mean_delay(flights):
    got = {(r.source, r.destination): r.mean_arrival_delay
           for r in rankings.route_mean_arrival_delay(flights).collect()}
    assert got == {("ORD", "JFK"): Decimal("-7.5000"), ("JFK", "LAX"): Decimal("11.0000"),
                   ("JFK", "ORD"): Decimal("0.0000"), ("JFK", "SFO"): Decimal("-9.0000"),
                   ("LAX", "SFO"): Decimal("1.0000"), ("SFO", "ORD"): Decimal("3.0000")}


@pytest.mark.parametrize("policy,ord_rank", [
    ("complete", ["UA", "DL", "AA"]),
    ("measure", ["DL", "AA", "UA"]),
    ("keep", ["WN", "DL", "AA", "UA"]),
])
def test_typed_rankings_by_policy(flights, policy, ord_rank):
    got = {r.airport: r.carrier_rank for r in rankings.rank_flights_by_airport(flights, "carrier", policy).collect()}
    assert got["ORD"] == ord_rank
    assert got["JFK"] == ["DL", "UA", "AA"]


def test_ranking_text_files(spark, tmp_path):
    # Made-up ranking dump text, including a log line without an airport.
    path = tmp_path / "part-00000"
    path.write_text("(ORD,{(UA),(9E),(PA (1))})\nWARN something\n(JFK,{})\n")
    got = {r.airport: r.codes for r in read_ranking_text(spark, str(path), 2).collect()}
    assert got == {"ORD": ["UA", "9E", "PA"], "JFK": []}
