"""Rankings of airports, carriers, destinations and routes.

Typed-table rankings read the `flights` table.  The per-airport batch rankings
read headerless flight text files (the `flight_files` line table), as the
original batch jobs did, and differ in how they treat missing delays:

* filtered: a line counts only when its departure delay parses;
* unfiltered: every line counts, and a member without any delay value has a
  NULL mean, which ranks first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.format import round_half_even_decimal
from contrail.functions.parse import computed_once, field, parse_decimal, split_line, usable_field
from contrail.operators.aggregate import complete_rows, endpoint_counts, mean_by_key, sum_count_by_key
from contrail.operators.ranking import ranked_members, top_k
from contrail.schema import RANK_SIZE
from contrail.sources.flight_text import named_flight_files
from contrail.sources.tables import flights as read_flights
from contrail.sources.tables import read_table

# ---------------------------------------------------------------- typed flight table


def rank_busiest_airports(flights: DataFrame, k: int = RANK_SIZE) -> DataFrame:
    """Top k airports by departures plus arrivals; ties by code."""
    counts = endpoint_counts(flights)
    return top_k(counts, [F.col("flights").desc(), F.col("airport").asc()], k)


def busiest_airports(spark: SparkSession, folder: str, k: int = RANK_SIZE) -> DataFrame:
    """Top 10 airports by flights departing from or arriving at them."""
    return rank_busiest_airports(read_flights(spark, folder), k)


def rank_carriers_by_arrival_delay(flights: DataFrame, k: int = RANK_SIZE) -> DataFrame:
    """The k carriers with the lowest mean arrival delay over complete rows."""
    means = mean_by_key(complete_rows(flights), ["airline"], "arr_delay", "mean_arr_delay") \
        .withColumnRenamed("airline", "carrier")
    return top_k(means, [F.col("mean_arr_delay").asc(), F.col("carrier").asc()], k)


def carrier_rank(spark: SparkSession, folder: str, k: int = RANK_SIZE) -> DataFrame:
    """The 10 carriers with the lowest mean arrival delay over complete flight rows."""
    return rank_carriers_by_arrival_delay(read_flights(spark, folder), k)


def rank_carriers_by_departure_delay(flights: DataFrame, k: int = RANK_SIZE) -> DataFrame:
    """The k carriers with the lowest mean departure delay over rows that have one."""
    rows = flights.where(F.col("airline").isNotNull() & F.col("dep_delay").isNotNull())
    means = mean_by_key(rows, ["airline"], "dep_delay", "mean_dep_delay") \
        .withColumnRenamed("airline", "carrier")
    return top_k(means, [F.col("mean_dep_delay").asc(), F.col("carrier").asc()], k)


def carrier_rank_by_departure_delay(spark: SparkSession, folder: str, k: int = RANK_SIZE) -> DataFrame:
    """The 10 carriers with the lowest mean departure delay."""
    return rank_carriers_by_departure_delay(read_flights(spark, folder), k)


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights per directed route (origin, dest), both endpoints present."""
    return (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
            .groupBy("origin", "dest").agg(F.count("*").alias("flights")))


def route_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of flights per directed route."""
    return route_counts(read_flights(spark, folder))


def rank_busiest_routes(flights: DataFrame, k: int = RANK_SIZE) -> DataFrame:
    counts = route_counts(flights)
    return top_k(counts, [F.col("flights").desc(), F.col("origin").asc(), F.col("dest").asc()], k)


def busiest_routes(spark: SparkSession, folder: str, k: int = RANK_SIZE) -> DataFrame:
    """Top 10 directed routes by number of flights."""
    return rank_busiest_routes(read_flights(spark, folder), k)


def rank_carriers_by_route(flights: DataFrame, k: int = RANK_SIZE) -> DataFrame:
    """Per directed route, up to k airlines by lowest mean arrival delay."""
    rows = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                         & F.col("airline").isNotNull() & F.col("arr_delay").isNotNull())
    means = mean_by_key(rows, ["origin", "dest", "airline"], "arr_delay", "mean")
    return ranked_members(means, ["origin", "dest"], "airline",
                          [F.col("mean").asc(), F.col("airline").asc()], k, "carrier_rank")


def carriers_by_route(spark: SparkSession, folder: str, k: int = RANK_SIZE) -> DataFrame:
    """Per directed route, the 10 carriers with the lowest mean arrival delay."""
    return rank_carriers_by_route(read_flights(spark, folder), k)


def route_mean_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per route over complete rows, as DECIMAL(18,4).

    The mean is the double sum over the count, rounded from its exact binary value
    with exact halves to even (1/32 gives 0.0312, 1/160 gives 0.0063).
    """
    sums = sum_count_by_key(complete_rows(flights), ["origin", "dest"], "arr_delay")
    return sums.select(
        F.col("origin").alias("source"), F.col("dest").alias("destination"),
        round_half_even_decimal(F.col("total") / F.col("n")).alias("mean_arrival_delay"))


def route_mean_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per directed route, to four decimals."""
    return route_mean_arrival_delay(read_flights(spark, folder))


# ---------------------------------------------------------------- flight text files

# Line fields used by the per-airport rankings (0-based).
CARRIER_FIELD, ORIGIN_FIELD, DEST_FIELD, DEP_DELAY_FIELD = 2, 4, 5, 7

MEMBER_FIELDS = {"carrier": CARRIER_FIELD, "destination": DEST_FIELD}
RANK_COLUMNS = {"carrier": "carrier_rank", "destination": "destination_rank"}


def _member_delays(lines: DataFrame, member: str) -> DataFrame:
    """(airport, member, dep_delay) for lines of flight files with both codes usable."""
    f = F.col("fields")
    rows = named_flight_files(lines).select(split_line("line").alias("fields")).select(computed_once(
        usable_field(f, ORIGIN_FIELD).alias("airport"),
        usable_field(f, MEMBER_FIELDS[member]).alias("member"),
        parse_decimal(field(f, DEP_DELAY_FIELD)).alias("dep_delay")))
    return rows.where(F.col("airport").isNotNull() & F.col("member").isNotNull())


def rank_by_airport(lines: DataFrame, member: str, k: int = RANK_SIZE,
                    unfiltered: bool = False) -> DataFrame:
    """Per origin airport, up to k members (carriers or destinations) by mean departure delay.

    Filtered (default): only lines whose departure delay parses count.  Unfiltered:
    every line counts; a member with no delay value has a NULL mean and ranks
    first.  Ties, NULL means included, are broken by code.
    """
    rows = _member_delays(lines, member)
    if not unfiltered:
        rows = rows.where(F.col("dep_delay").isNotNull())
    means = mean_by_key(rows, ["airport", "member"], "dep_delay", "mean")
    order = [F.col("mean").asc_nulls_first(), F.col("member").asc()]
    return ranked_members(means, ["airport"], "member", order, k, RANK_COLUMNS[member])


def _flight_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_files")


def carriers_by_airport(spark: SparkSession, folder: str, k: int = RANK_SIZE) -> DataFrame:
    """Per origin airport, the 10 carriers with the lowest mean departure delay (flight files)."""
    return rank_by_airport(_flight_files(spark, folder), "carrier", k)


def destinations_by_airport(spark: SparkSession, folder: str, k: int = RANK_SIZE) -> DataFrame:
    """Per origin airport, the 10 destinations with the lowest mean departure delay."""
    return rank_by_airport(_flight_files(spark, folder), "destination", k)


def carriers_by_airport_unfiltered(spark: SparkSession, folder: str, k: int = RANK_SIZE) -> DataFrame:
    """As carriers_by_airport over all lines; carriers without any delay rank first."""
    return rank_by_airport(_flight_files(spark, folder), "carrier", k, unfiltered=True)


def destinations_by_airport_unfiltered(spark: SparkSession, folder: str, k: int = RANK_SIZE) -> DataFrame:
    """As destinations_by_airport over all lines; destinations without any delay rank first."""
    return rank_by_airport(_flight_files(spark, folder), "destination", k, unfiltered=True)


# Missing-value policies for rankings over the typed table:
#   complete - a row counts only when all ten columns are present;
#   measure  - a row counts when the ranked delay is present;
#   keep     - every row counts; a member without any delay has a NULL mean and ranks first.
POLICIES = ("complete", "measure", "keep")
TABLE_MEMBERS = {"carrier": "airline", "destination": "dest"}


def rank_flights_by_airport(flights: DataFrame, member: str, policy: str = "measure",
                            k: int = RANK_SIZE, delay: str = "dep_delay") -> DataFrame:
    """Per origin airport of the typed table, up to k carriers or destinations by mean delay.

    `policy` chooses which rows count (see POLICIES); ties, NULL means included,
    are broken by code.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    rows = complete_rows(flights) if policy == "complete" else flights
    if policy == "measure":
        rows = rows.where(F.col(delay).isNotNull())
    rows = rows.select(F.col("origin").alias("airport"), F.col(TABLE_MEMBERS[member]).alias("member"), delay) \
        .where(F.col("airport").isNotNull() & F.col("member").isNotNull())
    means = mean_by_key(rows, ["airport", "member"], delay, "mean")
    order = [F.col("mean").asc_nulls_first(), F.col("member").asc()]
    return ranked_members(means, ["airport"], "member", order, k, RANK_COLUMNS[member])


def ranking_dump_lines(ranking: DataFrame, rank_col: str) -> DataFrame:
    """Render rankings as dump lines `(ABC,{(X1),(Y2)})`."""
    codes = F.array_join(F.transform(rank_col, lambda c: F.concat(F.lit("("), c, F.lit(")"))), ",")
    return ranking.select("airport", F.concat(F.lit("("), F.col("airport"), F.lit(",{"), codes,
                                              F.lit("})")).alias("line"))
