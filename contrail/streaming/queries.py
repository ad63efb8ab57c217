"""Streaming jobs run once over a stored message log, returning their final result.

Each function reads `<folder>/flight_events.parquet` as a stream, runs the job
until the stored messages are used up (trigger availableNow), and returns the
job's final result read back from what it wrote.  Output and checkpoints go to
a new folder under the shared work root.  The same `start_*` functions serve
standalone jobs against Kafka (see contrail.streaming.cli).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.heavy_hitters import DEFAULT_CAPACITY, heavy_hitters
from contrail.plans.rankings import RANK_COLUMNS
from contrail.schema import LINE_FIELD_NAMES
from contrail.session import new_work_dir
from contrail.sources.messages import message_file_stream, message_lines
from contrail.sources.tables import read_table, table_path
from contrail.streaming import jobs
from contrail.streaming.sinks import latest_per_key, latest_snapshot, stored_or_empty

AIRPORTS = "rank int, airport string, flights long"
TYPED_FLIGHT = ("day_of_week int, dep_date date, carrier string, flight_num int, origin string, dest string, "
                "dep_time int, dep_delay double, arr_time int, arr_delay double")


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored flight message log of `folder` as a stream."""
    return message_file_stream(spark, table_path(folder, "flight_events"), max_files_per_trigger)


def _run(spark: SparkSession, name: str, start) -> str:
    out = new_work_dir(spark, name)
    jobs.run_once(start(out))
    return out


def _snapshot(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The latest snapshot, or no rows if the stream had none."""
    found = latest_snapshot(spark, out)
    return spark.createDataFrame([], schema) if found is None else found


def _current(spark: SparkSession, out: str, keys: list[str], schema: str, newest: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """The newest row of each key, or no rows if the stream had none."""
    found = latest_per_key(spark, out, keys, newest)
    return spark.createDataFrame([], schema) if found is None else found


def busiest_airports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running top 10 airports by departures plus arrivals over the message stream."""
    lines = message_lines(message_stream(spark, folder))
    out = _run(spark, "busiest_airports_stream",
               lambda o: jobs.start_busiest_airports(lines, o, jobs.ONCE))
    return _snapshot(spark, f"{out}/result", AIRPORTS)


def carrier_rank_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running 10 carriers with the lowest mean arrival delay over complete message lines."""
    lines = message_lines(message_stream(spark, folder))
    out = _run(spark, "carrier_rank_stream", lambda o: jobs.start_carrier_rank(lines, o, jobs.ONCE))
    return _snapshot(spark, f"{out}/result", "rank int, carrier string, mean_arr_delay double")


def _rankings_stream(spark: SparkSession, folder: str, member: str) -> DataFrame:
    lines = message_lines(message_stream(spark, folder))
    served = read_table(spark, folder, f"served_{member}_rank")
    out = _run(spark, f"{member}s_by_airport_stream",
               lambda o: jobs.start_rankings_by_airport(lines, member, o, served, jobs.ONCE))
    return _snapshot(spark, f"{out}/result", f"airport string, {RANK_COLUMNS[member]} array<string>")


def carriers_by_airport_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin airport, the running 10 carriers by mean departure delay, published by airport."""
    return _rankings_stream(spark, folder, "carrier")


def destinations_by_airport_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin airport, the running 10 destinations by mean departure delay, published by airport."""
    return _rankings_stream(spark, folder, "destination")


def route_mean_delay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean arrival delay per route, to four decimals, published to the route table."""
    lines = message_lines(message_stream(spark, folder))
    served = read_table(spark, folder, "served_route_delay")
    out = _run(spark, "route_mean_delay_stream",
               lambda o: jobs.start_route_mean_delay(lines, o, served, jobs.ONCE))
    return _current(spark, f"{out}/result", ["source", "destination"],
                    "source string, destination string, mean_arrival_delay decimal(18,4)")


def route_delay_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running total arrival delay and flight count per route over complete lines."""
    lines = message_lines(message_stream(spark, folder))
    out = _run(spark, "route_delay_totals_stream", lambda o: jobs.start_route_delay_totals(lines, o, jobs.ONCE))
    return _current(spark, f"{out}/result", ["source", "destination"],
                    "source string, destination string, total_arr_delay double, flights long")


def airport_traffic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running departures and arrivals for every airport."""
    lines = message_lines(message_stream(spark, folder))
    out = _run(spark, "airport_traffic_stream", lambda o: jobs.start_airport_traffic(lines, o, jobs.ONCE))
    return _current(spark, f"{out}/result", ["airport"],
                    "airport string, departures long, arrivals long")


def daily_airport_departures_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running departures per flight date and origin airport."""
    lines = message_lines(message_stream(spark, folder))
    out = _run(spark, "daily_airport_departures_stream",
               lambda o: jobs.start_daily_airport_departures(lines, o, jobs.ONCE))
    return _current(spark, f"{out}/result", ["dep_date", "airport"],
                    "dep_date date, airport string, departures long")


def dedup_flight_messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each message of the stream once, by (topic, partition, offset)."""
    messages = message_stream(spark, folder)
    out = _run(spark, "dedup_flight_messages_stream", lambda o: jobs.start_dedup_messages(messages, o, jobs.ONCE))
    return stored_or_empty(spark, f"{out}/result", "topic string, partition int, offset long, timestamp timestamp, value string")


def ingest_flight_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flight rows once per message; unparseable messages go to quarantine."""
    messages = message_stream(spark, folder)
    out = _run(spark, "ingest_flight_stream", lambda o: jobs.start_ingest(messages, o, jobs.ONCE))
    return stored_or_empty(spark, f"{out}/flights", f"partition int, offset long, {TYPED_FLIGHT}, publish_time timestamp").select(
        *jobs.INGEST_COLUMNS)


def current_flights_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per flight of the message stream: the fields of its newest message."""
    messages = message_stream(spark, folder)
    out = _run(spark, "current_flights_stream", lambda o: jobs.start_current_flights(messages, o, jobs.ONCE))
    return _current(spark, f"{out}/flights", jobs.FLIGHT_KEY, f"{TYPED_FLIGHT}, publish_time timestamp, partition int, offset long",
                    tuple(jobs.NEWEST_MESSAGE)).select(*LINE_FIELD_NAMES, "publish_time")


def airport_heavy_hitters_approx(spark: SparkSession, folder: str, share: float = 0.02) -> DataFrame:
    """Airports holding at least 2% of departure and arrival mentions, with bounded state."""
    lines = message_lines(message_stream(spark, folder))
    out = _run(spark, "airport_heavy_hitters", lambda o: jobs.start_heavy_hitters(lines, o, jobs.ONCE))
    summary = _snapshot(spark, f"{out}/summary", "item string, counter long")
    total = _snapshot(spark, f"{out}/total", "total long").agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    hitters = heavy_hitters(summary, total, share, DEFAULT_CAPACITY)
    return hitters.select(F.col("item").alias("airport"),
                          F.floor("estimate").cast("long").alias("estimated_flights"))


def flight_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight text files of a folder (searched recursively) as a stream of `line` and `fields`.

    The file source remembers the files it has read in the query checkpoint, so a
    file is read once even across restarts.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return jobs.text_lines(reader.text(folder))


def busiest_airports_from_files(spark: SparkSession, text_folder: str) -> DataFrame:
    """Running top 10 airports over a folder of flight text files read as a stream."""
    lines = flight_text_stream(spark, text_folder)
    out = _run(spark, "busiest_airports_file_stream",
               lambda o: jobs.start_busiest_airports(lines, o, jobs.ONCE))
    return _snapshot(spark, f"{out}/result", AIRPORTS)


def busiest_airports_from_both(spark: SparkSession, folder: str, text_folder: str) -> DataFrame:
    """Running top 10 airports over the message stream and the flight text file stream together.

    The two sources are separate streams, each read once in full; their lines are
    unioned as a bag, so a flight present in both counts twice.
    """
    from_messages = message_lines(message_stream(spark, folder)).select("line", "fields")
    from_files = flight_text_stream(spark, text_folder).select("line", "fields")
    lines = from_messages.unionByName(from_files)
    out = _run(spark, "busiest_airports_union_stream",
               lambda o: jobs.start_busiest_airports(lines, o, jobs.ONCE))
    return _snapshot(spark, f"{out}/result", AIRPORTS)
