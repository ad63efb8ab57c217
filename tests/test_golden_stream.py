"""The twelve made-up flights as a message stream split unevenly across files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from contrail.sources.messages import message_file_stream, message_lines
from contrail.sources.rank_dumps import parse_ranking_lines
from contrail.streaming import jobs
from contrail.streaming.sinks import latest_per_key, latest_snapshot
from tests.test_golden import GOLDEN_LINES


def _write_messages(folder: str, name: str, lines: list[str], first_offset: int) -> None:
    n = len(lines)
    table = pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array([x.encode() for x in lines], pa.binary()),
        "topic": pa.array(["flights"] * n),
        "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
        "timestamp": pa.array([dt.datetime(2008, 1, 4)] * n, pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    pq.write_table(table, os.path.join(folder, name))


def _run(spark, start, splits):
    live = tempfile.mkdtemp(prefix="golden-live-")
    out = tempfile.mkdtemp(prefix="golden-out-")
    offset = 0
    for i, (lo, hi) in enumerate(splits):
        _write_messages(live, f"part-{i}.parquet", GOLDEN_LINES[lo:hi], offset)
        offset += hi - lo
        jobs.run_once(start(message_lines(message_file_stream(spark, live, 1)), out))
    return out


def test_airport_counts_after_each_file(spark):
    live = tempfile.mkdtemp(prefix="golden-live-")
    out = tempfile.mkdtemp(prefix="golden-out-")
    _write_messages(live, "part-0.parquet", GOLDEN_LINES[:6], 0)
    def start():
        return jobs.start_busiest_airports(message_lines(message_file_stream(spark, live, 1)), out,
                                           jobs.ONCE, show=False)

    jobs.run_once(start())
    first = {r.airport: r.flights for r in latest_snapshot(spark, f"{out}/result").collect()}
    assert first == {"ORD": 6, "JFK": 5, "LAX": 1}
    _write_messages(live, "part-1.parquet", GOLDEN_LINES[6:], 6)
    jobs.run_once(start())
    final = {r.airport: r.flights for r in latest_snapshot(spark, f"{out}/result").collect()}
    assert final == {"JFK": 9, "ORD": 8, "LAX": 4, "SFO": 3}


def test_route_mean_is_weighted_by_flight_not_by_batch(spark):
    out = _run(spark, lambda s, o: jobs.start_route_mean_delay(s, o, None, jobs.ONCE), [(0, 1), (1, 6), (6, 12)])
    got = {(r.source, r.destination): r.mean_arrival_delay
           for r in latest_per_key(spark, f"{out}/result", ["source", "destination"]).collect()}
    assert got[("ORD", "JFK")] == Decimal("-7.5000")
    assert got[("JFK", "LAX")] == Decimal("11.0000")


def test_carriers_by_airport_stream(spark):
    out = _run(spark, lambda s, o: jobs.start_rankings_by_airport(s, "carrier", o, None, jobs.ONCE),
               [(0, 1), (1, 6), (6, 12)])
    got = {r.airport: r.carrier_rank for r in latest_snapshot(spark, f"{out}/result").collect()}
    assert got == {"ORD": ["UA", "DL", "AA"], "JFK": ["DL", "UA", "AA"], "LAX": ["AA"], "SFO": ["AA"]}


# Made-up ranking dump lines, including noise and a lower-case airport.
@pytest.mark.parametrize("line,width,airport,codes", [
    ("(ORD,{(UA),(9E),(PA (1))})", 2, "ORD", ["UA", "9E", "PA"]),
    ("(SFO,{(ABC),(DL)})", 2, "SFO", ["AB", "DL"]),
    ("(JFK,{(SFO),(LAX),(ORD)})", 3, "JFK", ["SFO", "LAX", "ORD"]),
    ("(JFK,{})", 2, "JFK", []),
    ("(JFK,{})", 3, "JFK", []),
    ("noise", 2, None, None),
    ("(abc,{(UA)})", 2, None, None),
])
def test_ranking_text_lines(spark, line, width, airport, codes):
    rows = parse_ranking_lines(spark.createDataFrame([(line,)], "line string"), width).collect()
    if airport is None:
        assert rows == []
    else:
        assert [(r.airport, r.codes) for r in rows] == [(airport, codes)]
