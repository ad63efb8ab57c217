"""Batch reports over the stored flight message log.

The same rules as the streaming jobs: a message value is a UTF-8 flight line;
endpoints count when present and not `false`; a line is complete when it holds
no `false` and its first ten fields parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.format import fixed_decimals_text
from contrail.functions.parse import complete_line, computed_once, field, parse_date, parse_decimal
from contrail.operators.ranking import top_k
from contrail.schema import RANK_SIZE
from contrail.sources.messages import endpoint_mentions, message_lines
from contrail.sources.tables import read_table

BANNER = "======"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_events")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def message_lateness(messages: DataFrame, late_days: int = 1) -> DataFrame:
    """Per flight date: messages, messages published more than `late_days` after it, max lag."""
    lines = message_lines(messages)
    rows = lines.select(parse_date(field(F.col("fields"), 1)).alias("dep_date"),
                        F.datediff(utc_date("timestamp"), parse_date(field(F.col("fields"), 1))).alias("lag"))
    return (rows.where(F.col("dep_date").isNotNull())
            .groupBy("dep_date").agg(F.count("*").alias("messages"),
                                     F.count_if(F.col("lag") > late_days).alias("late"),
                                     F.max("lag").cast("int").alias("max_lag_days")))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight date, messages received and messages published over a day late."""
    return message_lateness(_events(spark, folder))


def airport_mention_counts(lines: DataFrame) -> DataFrame:
    """Per airport, the number of usable origin and destination fields (lines need `fields`)."""
    return endpoint_mentions(lines).groupBy("airport").agg(F.count("*").alias("flights"))


def leaderboard(top: DataFrame, key: str, value: Column) -> DataFrame:
    """Console leaderboard lines: position 0 is the banner, then `key: value` per rank."""
    body = top.select(F.col("rank").alias("position"), F.concat(F.col(key), F.lit(": "), value).alias("line"))
    banner = top.sparkSession.range(1).select(F.lit(0).alias("position"), F.lit(BANNER).alias("line"))
    return banner.unionByName(body)


def busiest_airports_lines(lines: DataFrame, k: int = RANK_SIZE) -> DataFrame:
    counts = airport_mention_counts(lines)
    top = top_k(counts, [F.col("flights").desc(), F.col("airport").asc()], k)
    return leaderboard(top, "airport", F.col("flights").cast("string"))


def airport_leaderboard_lines(spark: SparkSession, folder: str, k: int = RANK_SIZE,
                              show: bool = True) -> DataFrame:
    """Top airports of the message log by departures plus arrivals, as console lines."""
    lines = busiest_airports_lines(message_lines(_events(spark, folder)), k)
    return shown(lines) if show else lines


def complete_flight_values(lines: DataFrame) -> DataFrame:
    """Complete lines (no `false`, first ten fields parse) with their parsed codes and delays."""
    f = F.col("fields")
    return lines.select(computed_once(
        complete_line("line", f).alias("complete"),
        field(f, 2).alias("carrier"), field(f, 4).alias("origin"), field(f, 5).alias("dest"),
        parse_decimal(field(f, 7)).alias("dep_delay"), parse_decimal(field(f, 9)).alias("arr_delay"),
    )).where("complete").drop("complete")


def carrier_mean_lines(lines: DataFrame, k: int = RANK_SIZE) -> DataFrame:
    means = complete_flight_values(lines).groupBy("carrier").agg(F.avg("arr_delay").alias("mean_arr_delay"))
    top = top_k(means, [F.col("mean_arr_delay").asc(), F.col("carrier").asc()], k)
    return leaderboard(top, "carrier", fixed_decimals_text("mean_arr_delay", 6))


def carrier_leaderboard_lines(spark: SparkSession, folder: str, k: int = RANK_SIZE,
                              show: bool = True) -> DataFrame:
    """The carriers with the lowest mean arrival delay in the message log, as console lines."""
    lines = carrier_mean_lines(message_lines(_events(spark, folder)), k)
    return shown(lines) if show else lines


def print_lines(lines: DataFrame) -> list:
    """Print leaderboard lines in position order (a leaderboard has at most k + 1 rows)."""
    rows = lines.orderBy("position").collect()
    for row in rows:
        print(row.line)
    return rows


def shown(lines: DataFrame) -> DataFrame:
    """Print a leaderboard and return the printed rows, so it is computed once."""
    return lines.sparkSession.createDataFrame(print_lines(lines), lines.schema)


