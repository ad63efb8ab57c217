"""Wide raw on-time CSV exports, already split into fields.

Each export file starts with a header row; rows carry their file name
(`src_file`) and 1-based row number (`src_row`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import RAW_EXPORT_COLUMNS


def select_export_files(rows: DataFrame, suffix: str = "") -> DataFrame:
    """Rows of files whose name ends with `<suffix>.csv` (`2008` takes `x_2008.csv`)."""
    return rows.where(F.col("src_file").endswith(f"{suffix}.csv"))


def data_rows(rows: DataFrame) -> DataFrame:
    """Drop the header row (row 1) of every file."""
    return rows.where(F.col("src_row") != 1)


def read_raw_csv(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Data rows of the raw export CSV files in a folder, header rows skipped.

    Only files named `*<suffix>.csv` are read.  The reader drops the first line of
    every file (its header), quoted fields may hold commas, and every column is
    read as text; short rows get NULL for their missing columns.  Each row carries
    its file name in `src_file`.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_EXPORT_COLUMNS])
    df = (spark.read.schema(schema)
          .option("header", "true").option("enforceSchema", "true")
          .option("quote", '"').option("escape", '"')
          .option("mode", "PERMISSIVE")
          .option("pathGlobFilter", f"*{suffix}.csv")
          .csv(folder))
    return df.withColumn("src_file", F.col("_metadata.file_name"))
