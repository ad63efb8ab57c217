"""Schemas and column names shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed flight table, as stored: the carrier code is `airline`, the flight number `number`.
FLIGHT_TABLE_COLUMNS = [
    "day_of_week", "dep_date", "airline", "number", "origin", "dest",
    "dep_time", "dep_delay", "arr_time", "arr_delay",
]

FLIGHT_TABLE_SCHEMA = T.StructType([
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("dep_date", T.DateType()),
    T.StructField("airline", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("dep_time", T.IntegerType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_time", T.IntegerType()),
    T.StructField("arr_delay", T.DoubleType()),
])

# The ten fields of a flight line, in line order, with the names used for parsed lines.
# Kinds: "int" (integer text), "date" (YYYY-MM-DD), "code" (text kept as is), "decimal".
LINE_FIELDS = [
    ("day_of_week", "int"),
    ("dep_date", "date"),
    ("carrier", "code"),
    ("flight_num", "int"),
    ("origin", "code"),
    ("dest", "code"),
    ("dep_time", "int"),
    ("dep_delay", "decimal"),
    ("arr_time", "int"),
    ("arr_delay", "decimal"),
]
LINE_FIELD_NAMES = [name for name, _ in LINE_FIELDS]

# Parsed-line names mapped to the typed table's names.
LINE_TO_TABLE = {"carrier": "airline", "flight_num": "number"}

# Text standing for a missing value in flight lines.
MISSING = "false"

# The 40 columns of a raw on-time export, in file order.  A file's header row holds
# these names in capital letters.
RAW_EXPORT_COLUMNS = [
    "year", "quarter", "month", "day_of_month", "day_of_week", "fl_date",
    "unique_carrier", "airline_id", "carrier", "tail_num", "fl_num", "origin",
    "origin_city_name", "origin_state", "origin_state_fips", "origin_state_name",
    "origin_wac", "dest", "dest_city_name", "dest_state", "dest_state_fips",
    "dest_state_name", "crs_dep_time", "dep_time", "dep_time_blk", "dep_delay",
    "dep_delay_new", "dep_del15", "taxi_out", "wheels_off", "wheels_on", "taxi_in",
    "crs_arr_time", "arr_time_blk", "arr_time", "arr_delay_new", "arr_delay",
    "cancelled", "diverted", "distance",
]

# Positions of the raw export that make up a flight line, in line order.
RAW_FLIGHT_POSITIONS = [4, 5, 6, 10, 11, 17, 23, 25, 34, 36]

# Message log rows, shaped like a Kafka topic read.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FLIGHT_FILE_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Serving tables: name -> (key columns, value column).
SERVING_TABLES = {
    "carrier_rank_by_airport": (["airport"], "carrier_rank"),
    "destination_rank_by_airport": (["airport"], "destination_rank"),
    "source_destination_mean_delay": (["source", "destination"], "mean_arrival_delay"),
}

# Job defaults: ranking size, itinerary year, noon cut-off and connection gap in days.
RANK_SIZE = 10
ITINERARY_YEAR = 2008
NOON = 1200
CONNECTION_GAP_DAYS = 2
