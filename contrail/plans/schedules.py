"""Schedules rebuilt from flown flights: the timetable, its connections, and the fastest journeys.

A flight's scheduled departure is its departure time minus its departure delay, likewise for
arrivals.  Times of day are minutes after midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import new_work_dir
from contrail.sources.tables import flights as read_flights

DAY = 1440
#: Least and longest time between two flights of a connection, in minutes.
MIN_GAP, MAX_GAP = 30, 240


def minute_of_day(clock: str) -> Column:
    """HHMM clock time as minutes after midnight."""
    c = F.col(clock)
    return F.floor(c / 100) * 60 + c % 100


def scheduled_minute(clock: str, delay: str) -> Column:
    """The scheduled time of day of a departure or arrival, rounded down to whole minutes."""
    return F.floor(F.pmod(minute_of_day(clock) - F.col(delay), F.lit(float(DAY)))).cast("int")


def clock_time(minutes: Column) -> Column:
    """Minutes after midnight as an HHMM number."""
    return (F.floor(minutes / 60) * 100 + minutes % 60).cast("int")


# ---------------------------------------------------------------- timetable


def timetable(flights: DataFrame) -> DataFrame:
    """One row per service: carrier, flight number, route and both scheduled times, with the days it flew."""
    service = ["carrier", "flight_num", "origin", "dest", "sched_dep", "sched_arr"]
    flown = flights.dropna(subset=[c for c in flights.columns if c != "day_of_week"]).select(
        F.col("airline").alias("carrier"), F.col("number").alias("flight_num"), "origin", "dest",
        clock_time(scheduled_minute("dep_time", "dep_delay")).alias("sched_dep"),
        clock_time(scheduled_minute("arr_time", "arr_delay")).alias("sched_arr"), "dep_date")
    return flown.distinct().groupBy(*service).agg(
        F.min("dep_date").alias("first_date"), F.max("dep_date").alias("last_date"), F.count("*").alias("days"),
        F.array_join(F.sort_array(F.collect_set((F.weekday("dep_date") + 1).cast("string"))), "").alias("weekdays"))


def flight_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """The airlines' timetable: each service with its scheduled times, weekdays, and first and last date."""
    return timetable(read_flights(spark, folder))


# ---------------------------------------------------------------- missed connections


def time_blocks(start: int, end: int) -> list[tuple[int, int]]:
    """The fewest blocks that fill the minutes from `start` to `end`, both included, as (level, number).

    Block b of level k has the 2^k minutes from b * 2^k on.
    """
    blocks, level = [], 0
    while start <= end:
        if start % 2:
            blocks.append((level, start))
            start += 1
        if end % 2 == 0 and start <= end:
            blocks.append((level, end))
            end -= 1
        start, end, level = start // 2, end // 2, level + 1
    return blocks


def connection_counts(flights: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP) -> DataFrame:
    """Per airport, the same-day connections that the schedule offered, and those missed.

    The second flight leaves `min_gap` to `max_gap` minutes after the first arrives, by schedule.
    It is missed if the first really arrived after the second had really left.

    No pair of flights is ever built.  Flights with the same times are counted together, and the time
    in which an arrival has connections is cut into a few blocks; each departure stands in one
    block of every size.  Within a block, a running count by actual time says how many
    departures had left before each arrival.  So the work grows with the flights, and a hub's day has at
    most as many rows as there are pairs of scheduled and actual times.
    """
    used = flights.dropna(subset=["dep_date", "origin", "dest", "dep_time", "dep_delay", "arr_time", "arr_delay"]).select(
        "dep_date", "origin", "dest", "dep_delay", "arr_delay",
        scheduled_minute("dep_time", "dep_delay").alias("dep"), scheduled_minute("arr_time", "arr_delay").alias("arr"))
    def event(airport: str, counts: Column, leaves: bool, planned: str, delay: str) -> Column:
        return F.struct(F.col(airport).alias("airport"), counts.alias("counts"), F.lit(leaves).alias("leaves"),
                        F.col(planned).alias("planned"), (F.col(planned) + F.col(delay)).alias("actual"))

    events = used.select("dep_date", F.inline(F.array(
        event("dest", F.col("arr") >= F.col("dep"), False, "arr", "arr_delay"),  # no overnight flights
        event("origin", F.lit(True), True, "dep", "dep_delay"))))
    together = events.where("counts").groupBy("dep_date", "airport", "leaves", "planned", "actual").agg(
        F.count("*").alias("flights"))

    wanted = {minute: time_blocks(minute + min_gap, min(minute + max_gap, DAY - 1)) for minute in range(DAY)}
    levels = 1 + max((level for blocks in wanted.values() for level, _ in blocks), default=0)
    rows = [(False, minute, level, number) for minute, blocks in wanted.items() for level, number in blocks]
    rows += [(True, minute, level, minute >> level) for minute in range(DAY) for level in range(levels)]
    blocks = flights.sparkSession.createDataFrame(rows, "leaves boolean, planned int, level int, number int")
    # Some 30,000 rows, whatever the flights.
    placed = together.join(F.broadcast(blocks), ["leaves", "planned"])
    block = Window.partitionBy("dep_date", "airport", "level", "number")
    departures = F.when(F.col("leaves"), F.col("flights")).otherwise(0)
    # An arrival comes before the departures of the same minute, which it still caught.
    sofar = block.orderBy("actual", "leaves").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = placed.select("airport", "leaves", "flights", F.sum(departures).over(block).alias("offered"),
                            F.sum(departures).over(sofar).alias("left"))
    return counted.where("NOT leaves AND offered > 0").groupBy("airport").agg(
        F.sum(F.col("flights") * F.col("offered")).alias("connections"), F.sum(F.col("flights") * F.col("left")).alias("missed")) \
        .withColumn("missed_share", F.col("missed") / F.col("connections"))


def missed_connections(spark: SparkSession, folder: str, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP) -> DataFrame:
    """Per connecting airport, the same-day connections of the schedule and how many failed."""
    return connection_counts(read_flights(spark, folder), min_gap, max_gap)


# ---------------------------------------------------------------- fastest journeys


def _worthwhile(journeys: DataFrame) -> DataFrame:
    """Journeys that no other one between the same airports beats by leaving no earlier and arriving no later."""
    later = Window.partitionBy("from_airport", "to_airport").orderBy(F.desc("dep"), "arr", "fresh").rowsBetween(
        Window.unboundedPreceding, -1)
    return journeys.withColumn("_best", F.min("arr").over(later)).where("_best IS NULL OR arr < _best").drop("_best")


def journey_times(flights: DataFrame, min_gap: int = MIN_GAP) -> DataFrame:
    """Per ordered pair of airports, the shortest scheduled time of any journey within a day and of a direct one.

    Every scheduled flight is taken to run each day; overnight flights are left out.  A connection takes at
    least `min_gap` minutes.

    Each step adds one flight to the journeys found in the last one, until none gets better.  Of all journeys
    between two airports only those are kept that may be part of a fastest one, at most one for each minute
    of the day, so the stored steps grow with the pairs of airports and not with the flights.
    """
    if min_gap < 0:
        raise ValueError("min_gap must not be negative")
    spark = flights.sparkSession
    work = new_work_dir(spark, "journeys")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    services = flights.dropna(subset=["origin", "dest", "dep_time", "dep_delay", "arr_time", "arr_delay"]).select(
        F.col("origin").alias("from_airport"), F.col("dest").alias("to_airport"),
        scheduled_minute("dep_time", "dep_delay").alias("dep"), scheduled_minute("arr_time", "arr_delay").alias("arr"))
    earliest = services.where("arr > dep AND from_airport != to_airport").groupBy("from_airport", "to_airport", "dep").agg(
        F.min("arr").alias("arr"))
    direct = store(_worthwhile(earliest.withColumn("fresh", F.lit(True))), "direct")

    # Per route, the earliest arrival for whoever is ready at minute 0, 1, 2 and so on.
    before = F.lag("dep", 1, -1).over(Window.partitionBy("from_airport", "to_airport").orderBy("dep"))
    onward = store(direct.withColumn("wait", F.col("dep") - before).groupBy(
        F.col("from_airport").alias("change"), F.col("to_airport").alias("next")).agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("dep", F.expr("array_repeat(arr, wait)").alias("arrivals"))))["arrivals"])
        .alias("arrivals")), "onward")

    found, step = direct, 0
    while not found.where("fresh").isEmpty():
        step += 1
        longer = found.where("fresh").join(onward, F.col("to_airport") == F.col("change")).where("next != from_airport").select(
            "from_airport", F.col("next").alias("to_airport"), "dep", F.get("arrivals", F.col("arr") + min_gap).alias("arr"),
            F.lit(True).alias("fresh")).where("arr IS NOT NULL")
        found = store(_worthwhile(found.withColumn("fresh", F.lit(False)).unionByName(longer)), f"step-{step}")

    pair, shortest = ["from_airport", "to_airport"], F.min(F.col("arr") - F.col("dep"))
    return found.groupBy(*pair).agg(shortest.alias("minutes")).join(
        direct.groupBy(*pair).agg(shortest.alias("direct_minutes")), pair, "left")


def fastest_journeys(spark: SparkSession, folder: str, min_gap: int = MIN_GAP) -> DataFrame:
    """Shortest scheduled same-day travel time between every two airports, with any number of connections."""
    return journey_times(read_flights(spark, folder), min_gap)
