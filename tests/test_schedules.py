"""Schedules and source merging on hand-made flights, and what the jobs leave in their folders."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from contrail.plans import cleaning, messages, schedules, serving, sources
from contrail.schema import FLIGHT_TABLE_SCHEMA
from contrail.sources.tables import read_table
from tests.helpers import rows_of


def test_blocks_fill_every_range_once():
    for start in range(0, 60, 7):
        for end in range(start - 1, 130):
            minutes = [m for level, b in schedules.time_blocks(start, end) for m in range(b << level, (b + 1) << level)]
            assert sorted(minutes) == list(range(start, end + 1))


@pytest.mark.parametrize("gaps", [(30, 240), (0, 0), (1, 1439)])
def test_connections_equal_all_pairs(spark, gaps):
    rng = random.Random(4)
    clock = lambda m: m // 60 * 100 + m % 60
    rows = []
    for _ in range(400):
        dep, length, late = rng.randrange(1440), rng.randrange(30, 600), rng.randrange(-20, 200)
        rows.append((1, dt.date(2008, 1, rng.randrange(1, 3)), "AA", 1, rng.choice("XY"), rng.choice("XY"),
                     clock((dep + late) % 1440), float(late), clock((dep + length + late) % 1440), float(late)))
    rows += rows[:40]
    minute = lambda c, delay: (c // 100 * 60 + c % 100 - delay) % 1440
    want = {}
    for a in rows:
        for b in rows:
            leaves, arrives = minute(b[6], b[7]), minute(a[8], a[9])
            if a[1] == b[1] and a[5] == b[4] and arrives >= minute(a[6], a[7]) and gaps[0] <= leaves - arrives <= gaps[1]:
                pairs, missed = want.get(a[5], (0, 0))
                want[a[5]] = pairs + 1, missed + (arrives + a[9] > leaves + b[7])
    got = schedules.connection_counts(spark.createDataFrame(rows, FLIGHT_TABLE_SCHEMA), *gaps).collect()
    assert {r["airport"]: (r["connections"], r["missed"]) for r in got} == want


def test_rejected_lines_are_kept_with_their_place(spark, small_dir, tmp_path):
    sources.consolidate_flight_sources(spark, small_dir, str(tmp_path / "out"))
    lines = spark.read.parquet(str(tmp_path / "out" / "lines"))
    rejected = lines.where("NOT accepted")
    assert rejected.count() > 0 and rejected.where("line IS NULL AND source = 'files'").count() == 0
    assert lines.where("accepted AND line IS NOT NULL").count() == 0
    files = read_table(spark, small_dir, "flight_files").where("path LIKE '%/flights_%'").count()
    assert lines.where("source = 'files'").count() == files


def test_second_refresh_changes_no_list(spark, small_dir, tmp_path):
    first = serving.refresh_rankings_from_exports(spark, small_dir, str(tmp_path / "a"))
    served = {member: spark.read.parquet(str(tmp_path / "a" / member)) for member in serving.SERVED_TABLES}
    second = serving.refresh_rankings(read_table(spark, small_dir, "ontime_export"), served, str(tmp_path / "b"))
    assert rows_of(first) == rows_of(second)
    assert len(spark.read.parquet(str(tmp_path / "a" / "flights")).columns) == 10


def test_sample_reads_only_the_files_it_needs(spark, tmp_path):
    path = str(tmp_path / "flights.parquet")
    spark.range(0, 8000, 1, 16).write.parquet(path)
    table = spark.read.parquet(path)
    files = len(table.inputFiles())
    sample = cleaning.flight_sample(table, 700)
    # Each file has 500 successive ids, so the ids tell the files apart.
    assert files == 16 and sample.count() == 700 and sample.select(F.floor(F.col("id") / 500)).distinct().count() <= 2
    assert cleaning.flight_sample(table, 9000).count() == 8000 and cleaning.flight_sample(table, 0).count() == 0
    assert cleaning.flight_sample(spark.range(5), 3).count() == 3


def test_leaderboards_are_printed(spark, small_dir, capsys):
    for job in (messages.airport_leaderboard_lines, messages.carrier_leaderboard_lines):
        shown = job(spark, small_dir).orderBy("position").collect()
        assert capsys.readouterr().out.splitlines() == [r["line"] for r in shown] and len(shown) > 1


def test_statements_and_dumps_are_written_as_text(spark, small_dir, tmp_path):
    for job, column in ((serving.carrier_rank_inserts, "statement"), (serving.ranking_dump_text, "line")):
        out = str(tmp_path / column)
        rows = job(spark, small_dir, out=out)
        assert rows_of(spark.read.text(f"{out}/text")) == rows_of(rows.select(column)) != {}


@pytest.mark.parametrize("gap", [0, 30])
def test_fastest_journeys_equal_all_chains(spark, gap):
    rng = random.Random(7)
    clock = lambda m: m % 1440 // 60 * 100 + m % 60
    legs = [(*rng.choices("ABCDEF", k=2), dep := rng.randrange(1440), dep + rng.randrange(20, 300), rng.randrange(-9, 60))
            for _ in range(60)]
    rows = [(1, dt.date(2008, 1, 1), "AA", 1, a, b, clock(dep + late), float(late), clock(arr + late), float(late))
            for a, b, dep, arr, late in legs]
    unusable = [(1, None, "AA", 1, "A", "Z", 1000, None, 1001, 0.0), (1, None, "AA", 1, None, "Z", 1000, 0.0, 1001, 0.0)]
    flights = spark.createDataFrame(rows + rows[:9] + unusable, FLIGHT_TABLE_SCHEMA)

    services = [(a, b, dep, arr) for a, b, dep, arr, _ in legs if arr < 1440]
    chains, want = set(services), {}
    reached = chains
    while reached := {(a, y, dep, end) for a, b, dep, arr in reached for x, y, start, end in services
                      if x == b and start >= arr + gap} - chains:
        chains = chains | reached
    for found, place in ((chains, 0), (set(services), 1)):
        for a, b, dep, arr in found:
            if a != b:
                times = want.setdefault((a, b), [None, None])
                times[place] = min(arr - dep, times[place] or 1440)
    got = schedules.journey_times(flights, gap).collect()
    assert {(r["from_airport"], r["to_airport"]): [r["minutes"], r["direct_minutes"]] for r in got} == want
    assert any(direct is None for _, direct in want.values())
    assert schedules.journey_times(flights.limit(0), gap).count() == 0
