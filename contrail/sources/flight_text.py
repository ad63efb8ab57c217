"""Headerless flight text files: selection, parsing and validation of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parse import decoded_fields, field, file_name, split_line
from contrail.schema import LINE_FIELD_NAMES, MISSING

FLIGHT_FILE_PREFIX = "flights_"


def named_flight_files(lines: DataFrame, prefix: str = FLIGHT_FILE_PREFIX) -> DataFrame:
    """Keep lines of files whose name (after the last `/`) starts with `prefix`.

    Other files in the same folder, such as summary files, are ignored.
    """
    # The plain substring test is implied by the name test and can be pushed to the scan.
    return lines.where(F.col("path").contains(prefix) & file_name("path").startswith(prefix))


def read_text_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Lines of the text files in a folder as (path, line); `glob` filters file names.

    With `glob="flights_*"` only flight files are listed and read, so summary
    files in the same folder cost nothing.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(folder).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_flight_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the flight text files (`flights_*`) in a folder, as (path, line)."""
    return read_text_folder(spark, folder, FLIGHT_FILE_PREFIX + "*")


def with_line_status(lines: DataFrame) -> DataFrame:
    """Add the ten typed fields, `accepted` and `complete` to rows with a `line` column.

    A line is accepted when it has exactly ten fields, each `false` or a valid value
    of its type; it is complete when accepted and no field is `false`.
    """
    fields = F.col("_fields")
    # The split line is a generated column, so filters on parsed fields do not split it again.
    split = lines.select("*", F.explode(F.array(split_line("line"))).alias("_fields"))
    decoded = split.select("*", *decoded_fields(fields))
    # A field is valid when it is `false` or decoded to a value.
    valid = F.size(fields) == len(LINE_FIELD_NAMES)
    for i, name in enumerate(LINE_FIELD_NAMES):
        valid = valid & ((field(fields, i) == MISSING) | F.col(name).isNotNull())
    accepted = F.coalesce(valid, F.lit(False))
    return decoded.withColumns({
        "accepted": accepted, "complete": accepted & ~F.array_contains(fields, MISSING)}).drop("_fields")
