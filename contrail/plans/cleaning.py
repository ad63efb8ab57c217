"""Ingest and export: raw exports to flights, flight text files, the message log.

Jobs that must leave files behind write under a new folder of the shared work
root (`spark.checkpoint.dir`) unless an output folder is given, and return the
result read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.format import clock_text, fixed_decimals_text, or_missing, quoted_csv_value
from contrail.functions.parse import file_name, parse_date, parse_decimal, parse_int
from contrail.schema import FLIGHT_TABLE_COLUMNS, LINE_FIELD_NAMES, RAW_EXPORT_COLUMNS, RAW_FLIGHT_POSITIONS
from contrail.session import new_work_dir
from contrail.sources.flight_text import named_flight_files, with_line_status
from contrail.sources.messages import decode_messages
from contrail.sources.raw_export import data_rows, read_raw_csv, select_export_files
from contrail.sources.tables import flights as read_flights
from contrail.sources.tables import read_table

# ---------------------------------------------------------------- raw exports


def _raw_flight_values(rows: DataFrame) -> list:
    """The ten flight fields of raw rows, double quotes removed, empty text as NULL."""
    out = []
    for name, pos in zip(LINE_FIELD_NAMES, RAW_FLIGHT_POSITIONS):
        v = F.translate(F.col(RAW_EXPORT_COLUMNS[pos]), '"', "")
        out.append(F.when(v != "", v).alias(name))
    return out


TYPED_PARSERS = {
    "day_of_week": parse_int, "dep_date": parse_date, "flight_num": parse_int, "dep_time": parse_int,
    "dep_delay": parse_decimal, "arr_time": parse_int, "arr_delay": parse_decimal,
}


def clean_flight_rows(rows: DataFrame) -> DataFrame:
    """Raw export data rows to the typed ten-column flight table.

    Integers accept leading zeros (`0700` is 700), delays are decimal numbers
    (`-3.00`), dates are YYYY-MM-DD; a value that does not parse is NULL.  Codes
    keep case and spaces.
    """
    values = rows.select(*_raw_flight_values(rows))
    return values.select(*[
        TYPED_PARSERS[name](F.col(name)).alias(name) if name in TYPED_PARSERS else F.col(name)
        for name in LINE_FIELD_NAMES])


def clean_export(rows: DataFrame, suffix: str = "") -> DataFrame:
    """Export rows of the files named `*<suffix>.csv`, headers skipped, as typed flights."""
    return clean_flight_rows(data_rows(select_export_files(rows, suffix)))


def clean_flights(spark: SparkSession, folder: str, suffix: str = "", out: str | None = None) -> DataFrame:
    """Turn raw on-time exports into the typed flight table, written as Parquet."""
    rows = read_table(spark, folder, "ontime_export")
    out = out or new_work_dir(spark, "clean_flights")
    clean_export(rows, suffix).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def raw_text_lines(rows: DataFrame) -> DataFrame:
    """Raw export data rows as flight text lines: ten fields, `false` for missing, text kept.

    A value holding a comma is enclosed in double quotes.
    """
    values = [or_missing(quoted_csv_value(c)) for c in _raw_flight_values(rows)]
    return rows.select(F.concat_ws(",", *values).alias("line"))


def export_text_lines(rows: DataFrame, suffix: str = "") -> DataFrame:
    """Export rows of the files named `*<suffix>.csv`, headers skipped, as flight text lines."""
    return raw_text_lines(data_rows(select_export_files(rows, suffix)))


def clean_flights_text(spark: SparkSession, folder: str, suffix: str = "", out: str | None = None) -> DataFrame:
    """Turn raw on-time exports into headerless flight text files."""
    lines = export_text_lines(read_table(spark, folder, "ontime_export"), suffix)
    out = out or new_work_dir(spark, "clean_flights_text")
    lines.write.mode("errorifexists").text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def clean_csv_folder(spark: SparkSession, folder: str, out: str, suffix: str = "",
                     as_text: bool = False) -> DataFrame:
    """Clean the raw export CSV files (`*<suffix>.csv`) of a folder into `out`.

    Header rows are skipped per file by the reader.  The typed flight table is
    written as Parquet, or with `as_text` as headerless flight text lines.
    """
    rows = read_raw_csv(spark, folder, suffix)
    if as_text:
        raw_text_lines(rows).write.mode("errorifexists").text(out)
        return spark.read.text(out).withColumnRenamed("value", "line")
    clean_flight_rows(rows).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def export_profile(rows: DataFrame) -> DataFrame:
    """Per export file: data rows, short rows, rows missing either delay, and header check."""
    is_data = F.col("src_row") != 1
    header_ok = F.lit(True)
    for c in RAW_EXPORT_COLUMNS:
        header_ok = header_ok & F.coalesce(F.col(c) == c.upper(), F.lit(False))
    return rows.groupBy("src_file").agg(
        F.count_if(is_data).alias("data_rows"),
        F.count_if(is_data & F.col("distance").isNull()).alias("short_rows"),
        F.count_if(is_data & _blank("dep_delay")).alias("no_dep_delay"),
        F.count_if(is_data & _blank("arr_delay")).alias("no_arr_delay"),
        F.coalesce(F.bool_or(~is_data & header_ok), F.lit(False)).alias("header_ok"))


def raw_export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw export file, counts that show whether it is fit to clean."""
    return export_profile(read_table(spark, folder, "ontime_export"))


# ---------------------------------------------------------------- flight text files


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Lines of flights_* files with typed fields and an `accepted` flag."""
    return with_line_status(named_flight_files(lines))


def write_parsed_flight_files(lines: DataFrame, out: str) -> None:
    """Write accepted lines to `<out>/status=accepted` and rejected ones to `<out>/status=rejected`.

    One pass over the input writes both tables; the rejected table keeps the path,
    line number and raw text of each line.
    """
    parsed = parse_flight_lines(lines).withColumn(
        "status", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")))
    # Accepted rows need no raw text and rejected rows no typed fields.
    cleared = [F.when(~F.col("accepted"), F.col("line")).alias("line")] + [
        F.when(F.col("accepted"), F.col(c)).alias(c) for c in LINE_FIELD_NAMES]
    parsed.select("path", "line_no", *cleared, "status").write.mode("errorifexists") \
        .partitionBy("status").parquet(out)


def parse_flight_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse flight text files into typed rows; rejected lines go to a quarantine table."""
    out = out or new_work_dir(spark, "parse_flight_files")
    write_parsed_flight_files(read_table(spark, folder, "flight_files"), out)
    return (spark.read.parquet(out).where(F.col("status") == "accepted")
            .select("path", "line_no", *LINE_FIELD_NAMES))


def file_validation(lines: DataFrame) -> DataFrame:
    """Per file: lines, accepted, rejected and complete lines, and whether it is a flights_* file."""
    status = with_line_status(lines)
    return status.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.count_if("accepted").alias("accepted"),
        (F.count("*") - F.count_if("accepted")).alias("rejected"),
        F.count_if("complete").alias("complete")) \
        .withColumn("named_flights", file_name("path").startswith("flights_"))


def flight_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight text file, a validation report of its lines."""
    return file_validation(read_table(spark, folder, "flight_files"))


def flight_text_lines(flights: DataFrame) -> DataFrame:
    """Typed flights as headerless flight lines with `false` for missing values.

    Times are zero-padded to four digits, delays have two decimals, and a code
    holding a comma or a double quote is quoted with inner quotes doubled.
    """
    values = [
        F.col("day_of_week").cast("string"),
        F.col("dep_date").cast("string"),
        quoted_csv_value("airline"),
        F.col("number").cast("string"),
        quoted_csv_value("origin"),
        quoted_csv_value("dest"),
        clock_text("dep_time"),
        fixed_decimals_text("dep_delay", 2),
        clock_text("arr_time"),
        fixed_decimals_text("arr_delay", 2),
    ]
    return flights.select(F.concat_ws(",", *[or_missing(v) for v in values]).alias("line"))


def export_flights_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed flight table as headerless flight text files."""
    out = out or new_work_dir(spark, "export_flights_text")
    flight_text_lines(read_flights(spark, folder)).write.mode("errorifexists").text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def write_by_year(flights: DataFrame, out: str, max_records_per_file: int = 5_000_000) -> None:
    """Write flights partitioned by departure year; NULL years get their own partition.

    Rows are gathered by year before the write, and a year that holds a large share of
    them is split over several tasks; files are capped at `max_records_per_file` rows.
    """
    (flights.withColumn("year", F.year("dep_date"))
     .hint("rebalance", "year")
     .write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("year").parquet(out))


def write_flights_by_year(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the flight table partitioned by year and read it back."""
    out = out or new_work_dir(spark, "flights_by_year")
    write_by_year(read_flights(spark, folder), out)
    return spark.read.parquet(out).select(*FLIGHT_TABLE_COLUMNS, F.col("year").cast("int"))


# ---------------------------------------------------------------- message log and samples


def decode_flight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every message of the flight message log into typed fields."""
    return decode_messages(read_table(spark, folder, "flight_events"))


def flight_sample(flights: DataFrame, n: int = 10000) -> DataFrame:
    """Any n rows, for a quick look; no order or choice is implied.

    Of a table stored in many files, only as many files are read as hold n rows.  They are found by
    counting the rows of a few files, then of twice as many, which reads no columns.
    """
    files, few = flights.inputFiles(), 1
    while few < len(files):
        some = flights.where(F.col("_metadata.file_path").isin(files[:few]))
        if some.count() >= n:
            return some.limit(n)
        few *= 2
    return flights.limit(n)


def flight_sample_limit(spark: SparkSession, folder: str, n: int = 10000) -> DataFrame:
    """Take any fixed number of rows of the flight table."""
    return flight_sample(read_flights(spark, folder), n)
