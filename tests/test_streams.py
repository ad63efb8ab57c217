"""Streaming jobs equal their batch form, also when stopped and restarted midway.

The stored message log is split into several files; a first run sees only some
of them, a second run with the same output folder (and so the same checkpoint)
sees the rest.  Each run uses maxFilesPerTrigger=1, so every file is its own
micro-batch.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.operators.heavy_hitters import heavy_hitters
from contrail.plans import sql
from contrail.sources.messages import kafka_stream, message_file_stream, message_lines
from contrail.sources.tables import read_table, table_path
from contrail.streaming import cli, jobs, queries, sinks
from contrail.streaming.sinks import latest_snapshot
from tests.helpers import assert_same, duck_rows, duck_views, rows_of

PARTS = 4


@pytest.fixture(scope="module")
def split_log(small_dir):
    """The message log of the small tables in PARTS files (part 0 holds the first rows)."""
    table = pq.read_table(table_path(small_dir, "flight_events"))
    folder = tempfile.mkdtemp(prefix="log-parts-")
    step = (table.num_rows + PARTS - 1) // PARTS
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def run_in_two_parts(spark, split_log, start, first_parts: int = 2):
    """Run a stream job over the first files, then restart it over all files."""
    live = tempfile.mkdtemp(prefix="live-")
    out = tempfile.mkdtemp(prefix="out-")
    for i, path in enumerate(split_log):
        if i == first_parts:
            jobs.run_once(start(message_file_stream(spark, live, 1), out))
        os.link(path, os.path.join(live, os.path.basename(path)))
    jobs.run_once(start(message_file_stream(spark, live, 1), out))
    return out


def expected(small_dir, name):
    return duck_rows(duck_views(small_dir), sql.load(name))


def test_busiest_airports_restart(spark, split_log, small_dir):
    out = run_in_two_parts(spark, split_log,
                           lambda s, o: jobs.start_busiest_airports(message_lines(s), o, jobs.ONCE, show=False))
    assert_same(rows_of(latest_snapshot(spark, f"{out}/result")), expected(small_dir, "busiest_airports_stream"))
    # Several snapshots exist: one per micro-batch.
    assert spark.read.parquet(f"{out}/result").select("batch_id").distinct().count() >= PARTS


def test_carrier_rank_restart(spark, split_log, small_dir):
    out = run_in_two_parts(spark, split_log,
                           lambda s, o: jobs.start_carrier_rank(message_lines(s), o, jobs.ONCE, show=False))
    assert_same(rows_of(latest_snapshot(spark, f"{out}/result")), expected(small_dir, "carrier_rank_stream"))


def test_dedup_restart_passes_each_message_once(spark, split_log, small_dir):
    # Repeat the first file at the end: every message in it is a redelivery.
    doubled = split_log + [split_log[0]]
    live = tempfile.mkdtemp(prefix="live-")
    out = tempfile.mkdtemp(prefix="out-")
    for i, path in enumerate(doubled):
        if i == 2:
            jobs.run_once(jobs.start_dedup_messages(message_file_stream(spark, live, 1), out, jobs.ONCE))
        os.link(path, os.path.join(live, f"copy{i}-{os.path.basename(path)}"))
    jobs.run_once(jobs.start_dedup_messages(message_file_stream(spark, live, 1), out, jobs.ONCE))
    got = spark.read.parquet(f"{out}/result")
    assert_same(rows_of(got), expected(small_dir, "dedup_flight_messages_stream"))


def test_heavy_hitters_bounds(spark, split_log, small_dir):
    out = run_in_two_parts(spark, split_log,
                           lambda s, o: jobs.start_heavy_hitters(message_lines(s), o, jobs.ONCE, capacity=20))
    summary = latest_snapshot(spark, f"{out}/summary")
    assert summary.count() <= 20
    total = latest_snapshot(spark, f"{out}/total").first()["total"]
    exact = Counter()
    for row in duck_views(small_dir).execute(
            "SELECT f[5], f[6] FROM (SELECT string_split(decode(value), ',') AS f FROM flight_events)").fetchall():
        for a in row:
            if a not in (None, "", "false"):
                exact[a] += 1
    assert total == sum(exact.values())
    spread_bound = total / 21
    got = {r.item: r.estimate for r in heavy_hitters(summary, total, 0.0, 20).collect()}
    for item, est in got.items():
        assert exact[item] <= est + 1e-9 <= exact[item] + spread_bound + 1e-9
    for item, c in exact.items():
        if c > spread_bound:
            assert item in got


def test_stream_query_runner(spark, small_dir):
    got = queries.airport_heavy_hitters_approx(spark, small_dir)
    exact = Counter()
    for row in duck_views(small_dir).execute(
            "SELECT f[5], f[6] FROM (SELECT string_split(decode(value), ',') AS f FROM flight_events)").fetchall():
        for a in row:
            if a not in (None, "", "false"):
                exact[a] += 1
    total = sum(exact.values())
    reported = {r.airport: r.estimated_flights for r in got.collect()}
    for a, c in exact.items():
        if c >= 0.02 * total:
            assert a in reported
        if c < 0.019 * total:
            assert a not in reported
    for a, e in reported.items():
        assert exact[a] <= e <= exact[a] + 0.001 * total
    assert got.where(F.col("estimated_flights").isNull()).count() == 0


def test_standalone_launcher_runs_once(spark, split_log, small_dir):
    live = tempfile.mkdtemp(prefix="live-")
    for path in split_log:
        os.link(path, os.path.join(live, os.path.basename(path)))
    out = tempfile.mkdtemp(prefix="out-")
    cli.main(["busiest_airports", "--out", out, "--messages", live, "--once"])
    assert_same(rows_of(latest_snapshot(spark, f"{out}/result")), expected(small_dir, "busiest_airports_stream"))


def test_bounded_dedup_within_redelivery_window(spark, split_log, small_dir):
    # Every file is read twice in a row, so each copy arrives right after its original.
    live = tempfile.mkdtemp(prefix="live-")
    out = tempfile.mkdtemp(prefix="out-")
    for i, path in enumerate(split_log):
        os.link(path, os.path.join(live, f"a{i}-{os.path.basename(path)}"))
        os.link(path, os.path.join(live, f"b{i}-{os.path.basename(path)}"))
    jobs.run_once(jobs.start_dedup_messages(message_file_stream(spark, live, 2), out, jobs.ONCE,
                                            max_redelivery_delay="1000 days"))
    got = spark.read.parquet(f"{out}/result")
    assert_same(rows_of(got), expected(small_dir, "dedup_flight_messages_stream"))


def test_rankings_publish_each_batch(spark, split_log, small_dir, tmp_path):
    published = str(tmp_path / "published")
    publish = sinks.format_writer("parquet", mode="append", path=published)
    out = run_in_two_parts(spark, split_log, lambda s, o: jobs.start_rankings_by_airport(
        message_lines(s), "carrier", o, None, jobs.ONCE, publish=publish))
    rows = spark.read.parquet(published)
    # Every batch published the full current ranking; the last one equals the result.
    assert rows.count() >= latest_snapshot(spark, f"{out}/result").count() * 2


def test_file_stream_reads_each_file_once_across_restart(spark, small_dir, tmp_path):
    table = pq.read_table(table_path(small_dir, "flight_files")).to_pylist()
    by_path: dict[str, list] = {}
    for row in sorted(table, key=lambda r: (r["path"], r["line_no"])):
        by_path.setdefault(row["path"], []).append(row["line"])
    counts = Counter()
    for lines in by_path.values():
        for line in lines:
            f = line.split(",")
            for i in (4, 5):
                if len(f) > i and f[i] not in ("", "false"):
                    counts[f[i]] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    folder = tmp_path / "files"
    folder.mkdir()
    out = str(tmp_path / "out")
    paths = sorted(by_path)
    half = len(paths) // 2
    for i, path in enumerate(paths):
        if i == half:
            jobs.run_once(jobs.start_busiest_airports(queries.flight_text_stream(spark, str(folder)), out,
                                                      jobs.ONCE, show=False))
        (folder / f"file{i:04d}.txt").write_text("\n".join(by_path[path]) + "\n")
    jobs.run_once(jobs.start_busiest_airports(queries.flight_text_stream(spark, str(folder)), out,
                                              jobs.ONCE, show=False))
    got = [(r.airport, r.flights) for r in latest_snapshot(spark, f"{out}/result").orderBy("rank").collect()]
    assert got == want


def test_kafka_source_needs_the_connector(spark):
    # No Kafka connector is on this classpath: the reader is built, and loading names the source.
    with pytest.raises(Exception) as err:
        kafka_stream(spark, "localhost:9092", min_partitions=8)
    assert "kafka" in str(err.value).lower()


def test_union_stream_counts_both_sources_once_across_restart(spark, split_log, small_dir, tmp_path):
    file_rows = pq.read_table(table_path(small_dir, "flight_files")).to_pylist()
    message_values = [v.decode() if v is not None else None
                      for v in pq.read_table(table_path(small_dir, "flight_events")).column("value").to_pylist()]
    counts = Counter()
    for line in [r["line"] for r in file_rows] + [v for v in message_values if v is not None]:
        f = line.split(",")
        for i in (4, 5):
            if len(f) > i and f[i] not in ("", "false"):
                counts[f[i]] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    by_path: dict[str, list] = {}
    for row in file_rows:
        by_path.setdefault(row["path"], []).append(row["line"])
    files, live = tmp_path / "files", tmp_path / "live"
    files.mkdir()
    live.mkdir()
    out = str(tmp_path / "out")

    def start():
        lines = message_lines(message_file_stream(spark, str(live), 1)).select("line", "fields") \
            .unionByName(queries.flight_text_stream(spark, str(files), 1).select("line", "fields"))
        return jobs.start_busiest_airports(lines, out, jobs.ONCE, show=False)

    paths = sorted(by_path)
    for i, path in enumerate(paths[: len(paths) // 2]):
        (files / f"file{i:04d}.txt").write_text("\n".join(by_path[path]) + "\n")
    for path in split_log[:2]:
        os.link(path, live / os.path.basename(path))
    jobs.run_once(start())
    for i, path in enumerate(paths[len(paths) // 2:], start=len(paths) // 2):
        (files / f"file{i:04d}.txt").write_text("\n".join(by_path[path]) + "\n")
    for path in split_log[2:]:
        os.link(path, live / os.path.basename(path))
    jobs.run_once(start())
    got = [(r.airport, r.flights) for r in latest_snapshot(spark, f"{out}/result").orderBy("rank").collect()]
    assert got == want
