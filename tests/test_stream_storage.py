"""Stored batches: old folders go, results stay, replays and restarts change nothing."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from contrail.sources.messages import message_file_stream
from contrail.streaming import jobs, queries, sinks
from contrail.streaming.sinks import latest_per_key, latest_snapshot
from tests.helpers import rows_of

EVERY = 4


def batches_in(out) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in os.listdir(out) if name.startswith("batch_id="))


def test_changelog_is_compacted(spark, tmp_path):
    out, rng, want = str(tmp_path / "log"), random.Random(1), {}
    sink = sinks.changelog_sink(out, ["k"], every=EVERY)
    for n in range(30):
        if n == 17:
            sink = sinks.changelog_sink(out, ["k"], every=EVERY)  # a restart
        rows = {rng.randrange(12): f"{n}" for _ in range(3)}
        for _ in range(2 if n % 7 == 0 else 1):  # some batches are replayed
            sink(spark.createDataFrame(list(rows.items()), "k int, v string"), n)
        want |= rows
        if n % 5 == 0 or n in (15, 16, 17, 18):
            assert dict(map(tuple, latest_per_key(spark, out, ["k"]).collect())) == want
    left = batches_in(out)
    assert left[-1] == 29 and len([b for b in left if b >= 17]) <= 2 * EVERY and len([b for b in left if b < 17]) <= 2 * EVERY


def test_newest_row_does_not_depend_on_the_order_of_batches(spark, tmp_path):
    rows = [(k, t, f"{k}/{t}") for k in range(5) for t in range(20)]
    random.Random(2).shuffle(rows)
    sink = sinks.changelog_sink(str(tmp_path / "log"), ["k"], lambda b: sinks.newest_rows(b, ["k"], ["t"]), ["t"], EVERY)
    for n in range(20):
        sink(spark.createDataFrame(rows[n * 5:n * 5 + 5], "k int, t int, v string"), n)
    got = latest_per_key(spark, str(tmp_path / "log"), ["k"], ["t"]).collect()
    assert {tuple(r) for r in got} == {(k, 19, f"{k}/19") for k in range(5)}


def test_replaced_versions_are_removed(spark, tmp_path):
    snapshots, serving = str(tmp_path / "snapshots"), str(tmp_path / "serving")
    for start, end in ((0, 6), (6, 12)):  # two runs
        sink, folders = sinks.snapshot_sink(snapshots, lambda df: df), sinks.BatchFolders(serving)
        for n in range(start, end):
            rows = spark.createDataFrame([(n % 4, n)], "k int, v int")
            sink(rows, n)
            sinks.serving_upsert(spark, folders, None, rows, ["k"], n)
            assert latest_snapshot(spark, snapshots).first()["v"] == n
    # The last two versions of each run.
    assert batches_in(snapshots) == batches_in(serving) == [4, 5, 10, 11]
    assert {tuple(r) for r in latest_snapshot(spark, serving).collect()} == {(0, 8), (1, 9), (2, 10), (3, 11)}


def test_live_flight_table_over_restarts(spark, tmp_path):
    # Messages are made up for the test: every flight is reported several times, out of order and twice.
    rng, live, out = random.Random(3), str(tmp_path / "live"), str(tmp_path / "out")
    line = "2,2008-01-{day:02d},AA,{n},XXX,YYY,0900,{delay},1000,{late}"
    messages = [(None, line.format(day=1 + n % 3, n=n, delay=f"{t}.00", late="false" if t % 2 else "1.00").encode(), "flights", t % 2, t, t)
                for n in range(6) for t in range(12)]
    messages += messages[::5] + [(None, b"broken,line", "flights", 0, 99, 99), (None, None, "flights", 0, 100, 99)]
    rng.shuffle(messages)
    for part in range(6):
        rows = spark.createDataFrame(messages[part::6], "key binary, value binary, topic string, partition int, offset long, t long")
        rows.select("key", "value", "topic", "partition", "offset", F.timestamp_seconds("t").alias("timestamp"),
                    F.lit(0).alias("timestampType")).coalesce(1).write.mode("append").parquet(live)
        if part in (2, 5):
            jobs.run_once(jobs.start_current_flights(message_file_stream(spark, live, 1), out, jobs.ONCE))
    got = latest_per_key(spark, f"{out}/flights", jobs.FLIGHT_KEY, jobs.NEWEST_MESSAGE).collect()
    assert sorted((r["flight_num"], r["dep_delay"], r["arr_delay"], r["offset"]) for r in got) == [(n, 11.0, None, 11) for n in range(6)]


@pytest.mark.parametrize("name", [
    "busiest_airports_stream", "carrier_rank_stream", "carriers_by_airport_stream", "destinations_by_airport_stream",
    "route_mean_delay_stream", "route_delay_totals_stream", "airport_traffic_stream", "daily_airport_departures_stream",
    "dedup_flight_messages_stream", "ingest_flight_stream", "current_flights_stream", "airport_heavy_hitters_approx"])
def test_streams_without_messages(spark, small_dir, tmp_path, name):
    for table in ("served_carrier_rank", "served_destination_rank", "served_route_delay"):
        os.symlink(f"{small_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    (tmp_path / "flight_events.parquet").mkdir()
    empty = getattr(queries, name)(spark, str(tmp_path))
    assert empty.count() == 0
    full = getattr(queries, name)(spark, small_dir)
    assert [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in full.schema]
    assert rows_of(full)
