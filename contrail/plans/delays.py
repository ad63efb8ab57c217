"""Delay statistics over the typed flight table.

Every statistic here is a keyed hash aggregate (with a map-side partial step),
so a hot key such as a hub airport costs one partial row per input partition
before the shuffle.  Approximate statistics use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.parse import parse_decimal
from contrail.sources.raw_export import data_rows
from contrail.sources.tables import flights as read_flights
from contrail.sources.tables import read_table

# ---------------------------------------------------------------- calendar breakdowns


def carrier_daily_means(flights: DataFrame) -> DataFrame:
    rows = flights.where(F.col("dep_date").isNotNull() & F.col("airline").isNotNull()
                         & F.col("arr_delay").isNotNull())
    return rows.groupBy("dep_date", F.col("airline").alias("carrier")).agg(
        F.count("*").alias("flights"), F.avg("arr_delay").alias("mean_arr_delay"))


def daily_carrier_mean_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay and flight count per carrier per departure date."""
    return carrier_daily_means(read_flights(spark, folder))


def route_monthly_means(flights: DataFrame) -> DataFrame:
    rows = flights.where(F.col("dep_date").isNotNull() & F.col("origin").isNotNull()
                         & F.col("dest").isNotNull() & F.col("arr_delay").isNotNull())
    return rows.groupBy(F.year("dep_date").alias("year"), F.month("dep_date").alias("month"),
                        "origin", "dest").agg(
        F.count("*").alias("flights"), F.avg("arr_delay").alias("mean_arr_delay"))


def monthly_route_mean_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay and flight count per directed route per calendar month."""
    return route_monthly_means(read_flights(spark, folder))


def weekday_means(flights: DataFrame) -> DataFrame:
    return (flights.where(F.col("day_of_week").isNotNull())
            .groupBy("day_of_week").agg(
                F.count("*").alias("flights"), F.avg("dep_delay").alias("mean_dep_delay"),
                F.avg("arr_delay").alias("mean_arr_delay")))


def day_of_week_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean delays per stored day of the week (1 = Monday)."""
    return weekday_means(read_flights(spark, folder))


def departure_hour(dep_time) -> F.Column:
    """Hour of an HHMM clock value; 2400 (midnight) is hour 0."""
    h = F.floor(F.col(dep_time) / 100).cast("int")
    return F.when(h == 24, F.lit(0)).otherwise(h)


def hourly_departure_means(flights: DataFrame) -> DataFrame:
    return (flights.where(F.col("dep_time").isNotNull())
            .groupBy(departure_hour("dep_time").alias("hour")).agg(
                F.count("*").alias("flights"), F.avg("dep_delay").alias("mean_dep_delay")))


def departure_hour_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean departure delay per hour of actual departure."""
    return hourly_departure_means(read_flights(spark, folder))


def arrival_delay_histogram(flights: DataFrame, width: float = 15) -> DataFrame:
    """Flights per arrival-delay bucket [width*floor(d/width), +width)."""
    bucket = (F.lit(float(width)) * F.floor(F.col("arr_delay") / F.lit(float(width)))).cast("double")
    return (flights.where(F.col("arr_delay").isNotNull())
            .groupBy(bucket.alias("bucket_start")).agg(F.count("*").alias("flights")))


def delay_histogram(spark: SparkSession, folder: str, width: float = 15) -> DataFrame:
    """Histogram of arrival delays in fixed-width minute buckets."""
    return arrival_delay_histogram(read_flights(spark, folder), width)


def carrier_monthly_on_time(flights: DataFrame, late_minutes: float = 15) -> DataFrame:
    """Per carrier and calendar month: flights with an arrival delay, how many arrived on
    time (less than `late_minutes` late), and that share."""
    rows = flights.where(F.col("dep_date").isNotNull() & F.col("airline").isNotNull()
                         & F.col("arr_delay").isNotNull())
    counts = rows.groupBy(F.year("dep_date").alias("year"), F.month("dep_date").alias("month"),
                          F.col("airline").alias("carrier")).agg(
        F.count("*").alias("flights"), F.count_if(F.col("arr_delay") < late_minutes).alias("on_time"))
    return counts.withColumn("on_time_rate", F.col("on_time") / F.col("flights"))


def carrier_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly on-time arrival rate per carrier (arrivals less than 15 minutes late)."""
    return carrier_monthly_on_time(read_flights(spark, folder))


# ---------------------------------------------------------------- per route and airport


def route_delay_sums(flights: DataFrame) -> DataFrame:
    rows = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                         & F.col("arr_delay").isNotNull())
    return rows.groupBy("origin", "dest").agg(
        F.sum("arr_delay").alias("total_arr_delay"), F.count("*").alias("flights"))


def route_delay_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total arrival delay and count of flights with one, per directed route."""
    return route_delay_sums(read_flights(spark, folder))


def route_day_minimums(flights: DataFrame) -> DataFrame:
    rows = flights.where(F.col("dep_date").isNotNull() & F.col("origin").isNotNull()
                         & F.col("dest").isNotNull() & F.col("arr_delay").isNotNull())
    return rows.groupBy("dep_date", "origin", "dest").agg(
        F.min("arr_delay").alias("min_arr_delay"), F.count("*").alias("flights"))


def min_arrival_delay_per_route_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest arrival delay and number of flights with one, per date and route."""
    return route_day_minimums(read_flights(spark, folder))


def airport_delay_profile(flights: DataFrame) -> DataFrame:
    """Per airport: departures and their mean delay, arrivals and their mean delay.

    Each flight becomes two rows (its origin as a departure and its destination as
    an arrival), so one aggregate answers both sides.
    """
    sides = F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(True).alias("is_dep"),
                 F.col("dep_delay").alias("delay")),
        F.struct(F.col("dest").alias("airport"), F.lit(False).alias("is_dep"),
                 F.col("arr_delay").alias("delay")),
    )
    rows = flights.select(F.inline(sides)).where(F.col("airport").isNotNull())
    return rows.groupBy("airport").agg(
        F.count_if("is_dep").alias("departures"),
        F.avg(F.when(F.col("is_dep"), F.col("delay"))).alias("mean_dep_delay"),
        F.count_if(~F.col("is_dep")).alias("arrivals"),
        F.avg(F.when(~F.col("is_dep"), F.col("delay"))).alias("mean_arr_delay"))


def airport_mean_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, departures and mean departure delay, arrivals and mean arrival delay."""
    return airport_delay_profile(read_flights(spark, folder))


def carrier_coverage(flights: DataFrame) -> DataFrame:
    """Per carrier: flights and exact distinct origins, destinations and routes.

    Distinct (carrier, origin, dest) triples are formed first, so the distinct
    counts run over a table the size of the carriers' route map, not the flights.
    """
    triples = (flights.where(F.col("airline").isNotNull())
               .groupBy("airline", "origin", "dest").agg(F.count("*").alias("n")))
    return triples.groupBy(F.col("airline").alias("carrier")).agg(
        F.sum("n").alias("flights"),
        F.count_distinct("origin").alias("origins"),
        F.count_distinct("dest").alias("dests"),
        F.count_if(F.col("origin").isNotNull() & F.col("dest").isNotNull()).alias("routes"))


def carrier_airport_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier, flights and the numbers of distinct origins, destinations and routes."""
    return carrier_coverage(read_flights(spark, folder))


def missing_delays(flights: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in flights.columns:
        complete = complete & F.col(c).isNotNull()
    return flights.groupBy(F.col("airline").alias("carrier")).agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("dep_delay").isNull()).alias("no_dep_delay"),
        F.count_if(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNull()).alias("no_arr_delay_only"),
        F.count_if(complete).alias("complete"))


def missing_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier (NULL included), flights lacking delays and complete flights."""
    return missing_delays(read_flights(spark, folder))


def carrier_means_per_airport(flights: DataFrame) -> DataFrame:
    """Per origin, every carrier with its mean departure delay, ordered by carrier code.

    The list holds one element per carrier flying from the airport (the carriers
    are aggregated first), so its length is bounded by the number of carriers.
    """
    rows = flights.where(F.col("origin").isNotNull() & F.col("airline").isNotNull()
                         & F.col("dep_delay").isNotNull())
    means = rows.groupBy("origin", "airline").agg(F.avg("dep_delay").alias("mean_dep_delay"))
    return means.groupBy(F.col("origin").alias("airport")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("airline").alias("carrier"), "mean_dep_delay")))
        .alias("carriers"))


def carrier_means_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin airport, all carriers with their mean departure delay, unranked."""
    return carrier_means_per_airport(read_flights(spark, folder))


def route_outliers(flights: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Flights whose arrival delay exceeds their route's mean by more than `sigmas` deviations.

    Route statistics are aggregated first (one row per route) and joined back, so a
    busy route is never gathered into a single window partition.
    """
    rows = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                         & F.col("arr_delay").isNotNull())
    stats = rows.groupBy("origin", "dest").agg(
        F.avg("arr_delay").alias("route_mean"), F.stddev_pop("arr_delay").alias("route_stddev"))
    joined = rows.join(stats, ["origin", "dest"])
    out = joined.where((F.col("route_stddev") > 0)
                       & (F.col("arr_delay") > F.col("route_mean") + sigmas * F.col("route_stddev")))
    return out.select("dep_date", F.col("airline").alias("carrier"), F.col("number").alias("flight_num"),
                      "origin", "dest", "arr_delay", "route_mean", "route_stddev")


def delay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flights more than three standard deviations above their route's mean arrival delay."""
    return route_outliers(read_flights(spark, folder))


# ---------------------------------------------------------------- models and sketches


def carrier_delay_regression(flights: DataFrame) -> DataFrame:
    """Per carrier, least squares arr_delay = intercept + slope * dep_delay, and its r2.

    Uses the population (co)variances, which Spark merges exactly across
    partitions.  slope, intercept and r2 are NULL when dep_delay is constant; r2 is
    NULL when arr_delay is constant.
    """
    rows = flights.where(F.col("airline").isNotNull() & F.col("dep_delay").isNotNull()
                         & F.col("arr_delay").isNotNull())
    stats = rows.groupBy(F.col("airline").alias("carrier")).agg(
        F.count("*").alias("flights"),
        F.avg("dep_delay").alias("mx"), F.avg("arr_delay").alias("my"),
        F.var_pop("dep_delay").alias("vx"), F.var_pop("arr_delay").alias("vy"),
        F.covar_pop("dep_delay", "arr_delay").alias("cxy"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return stats.select(
        "carrier", "flights",
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"), r2.alias("r2"))


def arr_delay_regression_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier, a least-squares line predicting arrival delay from departure delay."""
    return carrier_delay_regression(read_flights(spark, folder))


def carrier_arrival_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per carrier, approximate 50th, 90th and 99th percentile arrival delays.

    `percentile_approx` keeps a mergeable quantile summary per carrier with rank
    error at most n / accuracy, and returns values that occur in the data.
    """
    rows = flights.where(F.col("airline").isNotNull() & F.col("arr_delay").isNotNull())
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col("airline").alias("carrier")).agg(
        F.count("*").alias("flights"), q.alias("q")).select(
        "carrier", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def carrier_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per carrier."""
    return carrier_arrival_quantiles(read_flights(spark, folder))


def distinct_flights_estimate(flights: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per origin, an HLL estimate of distinct (dep_date, airline, number) flights.

    The sketch keeps exact coupon lists while an airport has few flights, so
    small counts come out exact; larger ones have a relative error near 1%.
    Sketches merge map-side, so only one sketch per airport and partition moves.
    """
    rows = flights.where(F.col("origin").isNotNull() & F.col("dep_date").isNotNull()
                         & F.col("airline").isNotNull() & F.col("number").isNotNull())
    # The date and number have fixed shapes, so the airline last makes the key unambiguous.
    key = F.concat_ws(",", F.col("dep_date").cast("string"), F.col("number").cast("string"),
                      F.col("airline"))
    return rows.groupBy(F.col("origin").alias("airport")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("distinct_flights"))


def distinct_flights_per_airport_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct flights departing each airport."""
    return distinct_flights_estimate(read_flights(spark, folder))


# ---------------------------------------------------------------- fair comparisons


def delays_against_rivals(flights: DataFrame) -> DataFrame:
    """Per carrier, how much later it arrives than other carriers on the routes they share.

    A flight is compared with the mean of all flights of other carriers on its route, which follows
    from the sums of each carrier and route; flights themselves are read and shuffled once.
    """
    rows = flights.dropna(subset=["airline", "origin", "dest", "arr_delay"])
    own = rows.groupBy(F.col("airline").alias("carrier"), "origin", "dest").agg(
        F.count("*").alias("n"), F.sum("arr_delay").alias("total"))
    route = Window.partitionBy("origin", "dest")  # one row per carrier
    compared = own.select(
        "carrier", "n", "total", (F.sum("n").over(route) - F.col("n")).alias("others"), (F.sum("total").over(route) - F.col("total")).alias("rest"))
    contested = F.col("others") > 0
    return compared.groupBy("carrier").agg(
        F.sum("n").alias("flights"), F.sum(F.when(contested, F.col("n")).otherwise(0)).alias("contested_flights"),
        F.count_if(contested).alias("contested_routes"),
        F.sum(F.when(contested, F.col("total") - F.col("n") * F.col("rest") / F.col("others"))).alias("excess")) \
        .select("carrier", "flights", "contested_flights", "contested_routes",
                F.when(F.col("contested_flights") > 0, F.col("excess") / F.col("contested_flights")).alias("mean_excess_delay"))


def carrier_delay_against_rivals(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's arrival delays against its competitors' on the same routes."""
    return delays_against_rivals(read_flights(spark, folder))


def delays_from_previous_flight(export: DataFrame) -> DataFrame:
    """Per airport, the departure delay that came in with aircraft whose previous flight that day was late.

    Repeated rows count once.  Where an aircraft has different flights for one scheduled departure,
    its order is unknown and none of them counts.
    """
    text = {c: F.translate(F.col(c), '"', "") for c in ("tail_num", "fl_date", "origin", "dest", "crs_dep_time", "dep_delay", "arr_delay")}
    known = [F.when(text[c] != "", text[c]).alias(c) for c in ("tail_num", "fl_date", "origin", "dest")]
    numbers = [(parse_decimal(text[c]) + 0.0).alias(c) for c in ("crs_dep_time", "dep_delay", "arr_delay")]
    rows = data_rows(export).select(*known, *numbers).dropna(
        subset=["tail_num", "fl_date", "origin", "dest", "crs_dep_time", "dep_delay"])
    planned = rows.groupBy("tail_num", "fl_date", "crs_dep_time").agg(
        *[F.min(F.struct("origin", "dest", "dep_delay", "arr_delay")).alias("flight"),
          F.max(F.struct("origin", "dest", "dep_delay", "arr_delay")).alias("last")]).where("flight <=> last")
    day = Window.partitionBy("tail_num", "fl_date").orderBy("crs_dep_time")  # one aircraft's day
    turns = planned.select("flight.*", F.lag("flight").over(day).alias("before")).where(
        "before.dest = origin AND before.arr_delay IS NOT NULL")
    late = F.greatest(F.col("dep_delay"), F.lit(0.0))
    return turns.select(F.col("origin").alias("airport"), late.alias("late"),
                        F.greatest(F.least("before.arr_delay", "dep_delay"), F.lit(0.0)).alias("inherited")) \
        .groupBy("airport").agg(F.count("*").alias("turns"), F.sum("late").alias("delay_minutes"), F.sum("inherited").alias("inherited_minutes")) \
        .withColumn("inherited_share", F.when(F.col("delay_minutes") > 0, F.col("inherited_minutes") / F.col("delay_minutes")))


def inherited_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, how much departure delay came in with late aircraft."""
    return delays_from_previous_flight(read_table(spark, folder, "ontime_export"))
