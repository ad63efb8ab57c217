"""One flight table from several sources, and where they disagree."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.cleaning import clean_flight_rows
from contrail.schema import LINE_FIELD_NAMES
from contrail.session import new_work_dir
from contrail.sources.flight_text import named_flight_files, with_line_status
from contrail.sources.messages import decode_messages, message_text
from contrail.sources.raw_export import data_rows
from contrail.sources.tables import flights as read_flights
from contrail.sources.tables import read_table

FLIGHT_KEY = ["dep_date", "carrier", "flight_num", "origin", "dest"]


def flight_differences(flights: DataFrame, messages: DataFrame) -> DataFrame:
    """Flights whose arrival delays differ between the typed table and the message log, or that one of them lacks.

    The lists hold each source's different arrival delays, ascending; null if the source lacks the
    flight.  Both sources go through one aggregate, which keeps one row per flight and partition before it shuffles.
    """
    table = flights.select("dep_date", F.col("airline").alias("carrier"), F.col("number").alias("flight_num"), "origin", "dest",
                           "arr_delay", F.lit(False).alias("logged"))
    log = decode_messages(messages).select(*FLIGHT_KEY, "arr_delay", F.lit(True).alias("logged"))
    # Adding zero makes -0 a 0.
    both = table.unionByName(log).dropna(subset=FLIGHT_KEY).withColumn("arr_delay", F.col("arr_delay") + 0.0)
    lists = {side: F.when(F.bool_or(held), F.sort_array(F.collect_set(F.when(held, F.col("arr_delay")))))
             for side, held in (("table_delays", ~F.col("logged")), ("log_delays", F.col("logged")))}
    found = both.groupBy(*FLIGHT_KEY).agg(*[values.alias(side) for side, values in lists.items()])
    status = F.when(F.col("table_delays").isNull(), "log_only").when(F.col("log_delays").isNull(), "table_only").otherwise("differs")
    return found.where(~F.col("table_delays").eqNullSafe(F.col("log_delays"))).select(
        *FLIGHT_KEY, status.alias("status"), "table_delays", "log_delays")


def reconcile_log_with_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights on which the message log and the typed flight table disagree."""
    return flight_differences(read_flights(spark, folder), read_table(spark, folder, "flight_events"))


def merged_records(rows: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Each different flight record once, with a column `in_<source>` for each source that may hold it.

    `rows` has the ten fields of a flight line and `source`.  Nulls are equal to each other, and -0 to 0.
    """
    delays = {c: F.col(c) + 0.0 for c in LINE_FIELD_NAMES if c.endswith("_delay")}
    return rows.withColumns(delays).groupBy(*LINE_FIELD_NAMES).agg(
        *[F.bool_or(F.col("source") == name).alias(f"in_{name}") for name in sources])


def consolidate(export: DataFrame, files: DataFrame, messages: DataFrame, out: str) -> DataFrame:
    """Write `<out>/flights`, the merged flight table, and `<out>/lines`, the text that was read.

    Its part `accepted=false` is the quarantine: the rejected text with its source and place, which is
    the path and line number of a file's line, or the partition and offset of a message.  Lines are
    parsed once; accepted ones keep their fields instead of their text.
    """
    spark = export.sparkSession
    file_lines = named_flight_files(files).select(
        F.lit("files").alias("source"), F.concat_ws(":", "path", "line_no").alias("place"), "line")
    log_lines = messages.select(
        F.lit("log").alias("source"), F.concat_ws(":", "partition", "offset").alias("place"), message_text().alias("line"))
    lines = with_line_status(file_lines.unionByName(log_lines)).select(
        "source", "place", F.when(~F.col("accepted"), F.col("line")).alias("line"), *LINE_FIELD_NAMES, "accepted")
    lines.write.partitionBy("accepted").parquet(f"{out}/lines")
    accepted = spark.read.schema(lines.schema).parquet(f"{out}/lines").where("accepted")
    exported = clean_flight_rows(data_rows(export)).withColumn("source", F.lit("exports"))
    merged_records(accepted.select(*LINE_FIELD_NAMES, "source").unionByName(exported), ["exports", "files", "log"]) \
        .write.parquet(f"{out}/flights")
    return spark.read.parquet(f"{out}/flights")


def consolidate_flight_sources(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One clean flight table from raw exports, flight text files and the message log, naming each record's sources."""
    return consolidate(read_table(spark, folder, "ontime_export"), read_table(spark, folder, "flight_files"),
                       read_table(spark, folder, "flight_events"), out or new_work_dir(spark, "consolidated"))
