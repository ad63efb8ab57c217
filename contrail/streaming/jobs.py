"""Running aggregates over the flight message stream.

Each `start_*` function takes a streaming DataFrame of messages (Kafka layout:
key, value, topic, partition, offset, timestamp, ...) or of text lines, and
starts a query that writes under `out` and keeps its state in
`<out>/checkpoint`.  Restarting with the same `out` resumes from the
checkpoint without recounting.  Aggregates are all-time (no windows or
watermarks): a late message counts like any other.

Rankings need the whole current state, so they run in complete mode (the state
is one row per airport, carrier or airport-member pair, bounded by the code
space, not by the number of flights) and rank inside foreachBatch.  Keyed
running totals run in update mode and publish only the keys a batch changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.format import fixed_decimals_text, round_half_even_decimal
from contrail.functions.parse import field, parse_date, split_line, usable_field
from contrail.operators.heavy_hitters import DEFAULT_CAPACITY, merge_counts
from contrail.operators.ranking import ranked_members, top_k
from contrail.plans.messages import complete_flight_values, leaderboard, print_lines
from contrail.plans.rankings import RANK_COLUMNS
from contrail.schema import LINE_FIELD_NAMES, RANK_SIZE
from contrail.sources.flight_text import with_line_status
from contrail.sources.messages import endpoint_mentions, message_lines
from contrail.streaming.sinks import (
    BatchFolders, batch_path, changelog_sink, latest_snapshot, newest_rows, serving_upsert, snapshot_sink, write_batch,
)

ONCE = {"availableNow": True}
EVERY_10_SECONDS = {"processingTime": "10 seconds"}
EVERY_30_SECONDS = {"processingTime": "30 seconds"}


def _start(df: DataFrame, mode: str, handler: Callable, out: str, trigger: dict,
           name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", f"{out.rstrip('/')}/checkpoint")
              .trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def text_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """A stream of text lines (e.g. readStream.text) with `line` and split `fields`."""
    return lines.withColumn("line", F.col(column)).withColumn("fields", split_line("line"))


# ---------------------------------------------------------------- global rankings


def airport_mention_counts(lines: DataFrame) -> DataFrame:
    """Running count per airport of usable origin and destination fields."""
    return endpoint_mentions(lines).groupBy("airport").agg(F.count("*").alias("flights"))


def _top_airports(k: int):
    return lambda counts: top_k(counts, [F.col("flights").desc(), F.col("airport").asc()], k)


def _print_airports(top: DataFrame) -> None:
    print_lines(leaderboard(top, "airport", F.col("flights").cast("string")))


def start_busiest_airports(lines: DataFrame, out: str, trigger: dict = EVERY_10_SECONDS,
                           k: int = RANK_SIZE, show: bool = True) -> StreamingQuery:
    """Running top-k airports by departures plus arrivals; prints the leaderboard per batch."""
    handler = snapshot_sink(f"{out}/result", _top_airports(k), _print_airports if show else None)
    return _start(airport_mention_counts(lines), "complete", handler, out, trigger)


def start_carrier_rank(lines: DataFrame, out: str, trigger: dict = EVERY_10_SECONDS,
                       k: int = RANK_SIZE, show: bool = True) -> StreamingQuery:
    """Running k carriers with the lowest mean arrival delay over complete lines.

    The state per carrier is (sum, count), so the mean is weighted by flight, not
    by batch.
    """
    sums = complete_flight_values(lines).groupBy("carrier").agg(
        F.sum("arr_delay").alias("total"), F.count("*").alias("n"))

    def rank(state: DataFrame) -> DataFrame:
        means = state.select("carrier", (F.col("total") / F.col("n")).alias("mean_arr_delay"))
        return top_k(means, [F.col("mean_arr_delay").asc(), F.col("carrier").asc()], k)

    def show_top(top: DataFrame) -> None:
        print_lines(leaderboard(top, "carrier", fixed_decimals_text("mean_arr_delay", 6)))

    handler = snapshot_sink(f"{out}/result", rank, show_top if show else None)
    return _start(sums, "complete", handler, out, trigger)


# ---------------------------------------------------------------- per-airport rankings


def start_rankings_by_airport(lines: DataFrame, member: str, out: str, served: DataFrame | None = None,
                              trigger: dict = EVERY_10_SECONDS, k: int = RANK_SIZE,
                              publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Per origin airport, the running k carriers or destinations by mean departure delay.

    After each batch the current ranking of every airport is written as a
    snapshot (`<out>/result`) and upserted by airport into the serving table
    (`<out>/serving`, starting from `served`); airports without a ranking keep
    their served rows.  `publish`, when given, also receives the ranking rows of
    every batch (e.g. `sinks.format_writer` for a key-value store).
    """
    values = complete_flight_values(lines).withColumn(
        "member", F.col("carrier") if member == "carrier" else F.col("dest"))
    sums = values.groupBy(F.col("origin").alias("airport"), "member").agg(
        F.sum("dep_delay").alias("total"), F.count("*").alias("n"))
    rank_col = RANK_COLUMNS[member]
    results, serving = BatchFolders(f"{out}/result"), BatchFolders(f"{out}/serving")

    def handle(state: DataFrame, batch_id: int) -> None:
        spark = state.sparkSession
        means = state.select("airport", "member", (F.col("total") / F.col("n")).alias("mean"))
        ranking = ranked_members(means, ["airport"], "member",
                                 [F.col("mean").asc(), F.col("member").asc()], k, rank_col)
        results.write_version(ranking, batch_id)
        current = spark.read.parquet(batch_path(f"{out}/result", batch_id))
        updates = current.withColumn("updated_at", F.current_timestamp())
        serving_upsert(spark, serving, served, updates, ["airport"], batch_id)
        if publish is not None:
            publish(current, batch_id)

    return _start(sums, "complete", handle, out, trigger)


# ---------------------------------------------------------------- keyed running totals


def start_route_mean_delay(lines: DataFrame, out: str, served: DataFrame | None = None,
                           trigger: dict = EVERY_30_SECONDS,
                           publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Running mean arrival delay per route, four decimals, upserted into the serving table.

    Update mode: each batch publishes only the routes it changed, to a changelog
    (`<out>/result`), to the serving table (`<out>/serving`) and to `publish`
    when given.
    """
    sums = complete_flight_values(lines).groupBy(
        F.col("origin").alias("source"), F.col("dest").alias("destination")).agg(
        F.sum("arr_delay").alias("total"), F.count("*").alias("n"))
    serving = BatchFolders(f"{out}/serving")
    log_changes = changelog_sink(f"{out}/result", ["source", "destination"], lambda changed: changed.select(
        "source", "destination", round_half_even_decimal(F.col("total") / F.col("n")).alias("mean_arrival_delay")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        log_changes(changed, batch_id)
        # At least the changed routes; every 16th batch has all, which changes nothing but their time of update.
        current = spark.read.parquet(batch_path(f"{out}/result", batch_id))
        serving_upsert(spark, serving, served,
                       current.withColumn("updated_at", F.current_timestamp()),
                       ["source", "destination"], batch_id)
        if publish is not None:
            publish(current, batch_id)

    return _start(sums, "update", handle, out, trigger)


def start_route_delay_totals(lines: DataFrame, out: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Running total arrival delay and count per route over complete lines (changelog)."""
    sums = complete_flight_values(lines).groupBy(
        F.col("origin").alias("source"), F.col("dest").alias("destination")).agg(
        F.sum("arr_delay").alias("total_arr_delay"), F.count("*").alias("flights"))
    return _start(sums, "update", changelog_sink(f"{out}/result", ["source", "destination"]), out, trigger)


def start_airport_traffic(lines: DataFrame, out: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Running departures and arrivals per airport (changelog)."""
    counts = endpoint_mentions(lines).groupBy("airport").agg(
        F.count_if(F.col("role") == "dep").alias("departures"),
        F.count_if(F.col("role") == "arr").alias("arrivals"))
    return _start(counts, "update", changelog_sink(f"{out}/result", ["airport"]), out, trigger)


def start_daily_airport_departures(lines: DataFrame, out: str,
                                   trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Running departures per (flight date, origin); late messages still update their date."""
    f = F.col("fields")
    rows = lines.select(parse_date(field(f, 1)).alias("dep_date"), usable_field(f, 4).alias("airport"))
    counts = (rows.where(F.col("dep_date").isNotNull() & F.col("airport").isNotNull())
              .groupBy("dep_date", "airport").agg(F.count("*").alias("departures")))
    return _start(counts, "update", changelog_sink(f"{out}/result", ["dep_date", "airport"]), out, trigger)


# ---------------------------------------------------------------- message-level streams


MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame, max_redelivery_delay: str | None = None,
                      ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Messages with redeliveries of the same `ids` dropped.

    By default every id seen is kept in the checkpointed state, which is exact
    whenever a copy arrives.  When copies are known to arrive within a bounded
    time of the original (`max_redelivery_delay`, e.g. "2 hours"), ids are kept
    only that long past the latest publish time, which bounds the state.
    """
    if max_redelivery_delay is None:
        return messages.dropDuplicates(list(ids))
    return messages.withWatermark("timestamp", max_redelivery_delay).dropDuplicatesWithinWatermark(list(ids))


def start_dedup_messages(messages: DataFrame, out: str, trigger: dict = EVERY_10_SECONDS,
                         max_redelivery_delay: str | None = None) -> StreamingQuery:
    """Pass each message (topic, partition, offset) on once, to a Parquet table at `<out>/result`.

    Seen ids are kept in the checkpointed deduplication state, and the file sink
    commits each batch exactly once, so a restart lets no message through twice.
    """
    distinct = distinct_messages(messages, max_redelivery_delay).select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    return (distinct.writeStream.format("parquet").outputMode("append")
            .option("path", f"{out}/result").option("checkpointLocation", f"{out}/checkpoint")
            .trigger(**trigger).start())


def start_ingest(messages: DataFrame, out: str, trigger: dict = EVERY_10_SECONDS,
                 max_redelivery_delay: str | None = None) -> StreamingQuery:
    """Typed flight rows once per message (`<out>/flights`), unparseable ones to `<out>/quarantine`.

    A message is accepted when its value has exactly ten fields, each `false` or a
    valid value of its type.  Redeliveries of a (partition, offset) are
    dropped using checkpointed state; each batch's two outputs are rewritten whole
    on a replay, so restarts neither lose nor repeat rows.
    """
    lines = message_lines(distinct_messages(messages, max_redelivery_delay, ["partition", "offset"])).drop("fields")
    marked = with_line_status(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where("accepted").select(
                "partition", "offset", *LINE_FIELD_NAMES, F.col("timestamp").alias("publish_time"))
            bad = batch.where(~F.col("accepted")).select(
                "partition", "offset", F.col("line").alias("value"), F.col("timestamp").alias("publish_time"))
            write_batch(good, f"{out}/flights", batch_id)
            write_batch(bad, f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return _start(marked, "append", handle, out, trigger)


FLIGHT_KEY = ["dep_date", "carrier", "flight_num", "origin", "dest"]
#: Of two messages about a flight, the one with the higher publish time, partition and offset is newer.
NEWEST_MESSAGE = ["publish_time", "partition", "offset"]


def start_current_flights(messages: DataFrame, out: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """A live flight table (`<out>/flights`): per flight, the fields of its newest accepted message.

    A flight is known by date, carrier, flight number, origin and destination, which must all be
    there; its other fields may be missing, and then replace older values as well.  Newest is what was
    published last, not what was read last, so the table does not depend on how the
    stream is cut into batches, and redeliveries change nothing.  A batch writes only the flights it
    has messages about; `latest_per_key` reads the current rows.
    """
    lines = with_line_status(message_lines(messages).drop("fields"))
    known = lines.where("accepted").where(" AND ".join(f"{c} IS NOT NULL" for c in FLIGHT_KEY))
    flights = known.select(*LINE_FIELD_NAMES, F.col("timestamp").alias("publish_time"), "partition", "offset")
    handler = changelog_sink(f"{out}/flights", FLIGHT_KEY, lambda batch: newest_rows(batch, FLIGHT_KEY, NEWEST_MESSAGE), NEWEST_MESSAGE)
    return _start(flights, "append", handler, out, trigger)


INGEST_COLUMNS = ["partition", "offset", *LINE_FIELD_NAMES, "publish_time"]


def run_once(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()




# ---------------------------------------------------------------- approximate heavy hitters


def start_heavy_hitters(lines: DataFrame, out: str, trigger: dict = EVERY_10_SECONDS,
                        capacity: int | None = None) -> StreamingQuery:
    """Airports' mention counts in a Misra-Gries summary of bounded size.

    Each batch's mentions are counted per airport by Spark, merged into the
    previous summary (at most `capacity` rows) and written as version N under
    `<out>/summary`, with the running total under `<out>/total`.  State size does
    not depend on the number of airports.
    """
    cap = capacity or DEFAULT_CAPACITY
    summaries, totals = BatchFolders(f"{out}/summary"), BatchFolders(f"{out}/total")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = endpoint_mentions(batch).groupBy(F.col("airport").alias("item")) \
            .agg(F.count("*").alias("counter"))
        counts.persist()
        try:
            batch_total = counts.agg(F.sum("counter")).first()[0] or 0
            summary = latest_snapshot(spark, f"{out}/summary", before=batch_id)
            total_row = latest_snapshot(spark, f"{out}/total", before=batch_id)
            previous_total = total_row.first()["total"] if total_row is not None else 0
            merged = merge_counts(summary, counts, cap)
            summaries.write_version(merged, batch_id)
            totals.write_version(spark.range(1).select(
                F.lit(previous_total + batch_total).cast("long").alias("total")), batch_id)
        finally:
            counts.unpersist()

    return _start(lines, "append", handle, out, trigger)
