"""Text dumps of per-airport rankings, like `(ABC,{(X1),(Y2)})`.

A line names its airport as the leftmost three capital letters directly followed
by a comma; its ranked codes are the successive non-overlapping runs of exactly
`width` characters from A-Z and 0-9 in the text after that comma (2 for
carriers, 3 for destination airports).  Lines without an airport are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Leftmost "three capitals and a comma", and the text after that comma.
AIRPORT_LINE = r"(?s)^.*?([A-Z]{3}),(.*)$"

CODE_WIDTH = {"carrier": 2, "destination": 3}


def parse_ranking_lines(lines: DataFrame, width: int, line_col: str = "line") -> DataFrame:
    """Add `airport` and `codes` to ranking lines, keeping only lines with an airport."""
    line = F.col(line_col)
    has_airport = line.rlike(AIRPORT_LINE)
    rest = F.regexp_extract(line, AIRPORT_LINE, 2)
    return (lines.where(has_airport)
            .withColumn("airport", F.regexp_extract(line, AIRPORT_LINE, 1))
            .withColumn("codes", F.regexp_extract_all(rest, F.lit(f"([A-Z0-9]{{{width}}})"), 1)))


def dump_lines(dumps: DataFrame, kind: str) -> DataFrame:
    """Ranking dump rows of one kind (`carrier` or `destination`), parsed."""
    return parse_ranking_lines(dumps.where(F.col("kind") == kind), CODE_WIDTH[kind])


def read_ranking_text(spark: SparkSession, paths: str | list[str], width: int) -> DataFrame:
    """Read exported ranking text files and parse their lines (path, line, airport, codes)."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    return parse_ranking_lines(lines, width)
