"""Serving tables: per-airport carrier and destination rankings and route mean delays.

A serving table holds one row per key.  Jobs here load exported ranking dumps,
merge freshly computed rankings, render CQL INSERT statements for loading a
key-value store by hand, and report which served rankings would change.
The merge functions return the whole table after the merge; the jobs store it
as a new version folder (`write_serving_table`), because a table cannot be
overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.upsert import upsert_by_key
from contrail.plans.cleaning import clean_flight_rows
from contrail.plans.rankings import (
    RANK_COLUMNS, rank_by_airport, rank_flights_by_airport, ranking_dump_lines, route_mean_arrival_delay,
)
from contrail.schema import LINE_TO_TABLE
from contrail.session import new_work_dir
from contrail.sources.rank_dumps import dump_lines
from contrail.sources.raw_export import data_rows
from contrail.sources.tables import flights as read_flights
from contrail.sources.tables import read_table

SERVED_TABLES = {"carrier": "served_carrier_rank", "destination": "served_destination_rank"}
CQL_TABLES = {"carrier": "carrier_rank_by_airport", "destination": "destination_rank_by_airport"}
DEFAULT_KEYSPACE = "ontime"


def latest_dump_rankings(dumps: DataFrame, kind: str) -> DataFrame:
    """Per airport, the codes of its latest dump line by (dumped_at, path, line_no)."""
    lines = dump_lines(dumps, kind)
    latest = lines.groupBy("airport").agg(
        F.max(F.struct("dumped_at", "path", "line_no", "codes")).alias("_l"))
    return latest.select("airport", F.col("_l.codes").alias(RANK_COLUMNS[kind]),
                         F.col("_l.dumped_at").alias("updated_at"))


def load_rankings(served: DataFrame, dumps: DataFrame, kind: str) -> DataFrame:
    """The serving table after loading the latest dumped ranking of each airport."""
    return upsert_by_key(served, latest_dump_rankings(dumps, kind), ["airport"])


def load_carrier_rankings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load exported carrier ranking dumps into the carrier ranking serving table.

    The table after loading is written as a new version (under `out`) and returned.
    """
    table = load_rankings(read_table(spark, folder, SERVED_TABLES["carrier"]),
                          read_table(spark, folder, "rank_dumps"), "carrier")
    return write_serving_table(table, out or new_work_dir(spark, "carrier_rank_by_airport"))


def load_destination_rankings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load exported destination ranking dumps into the destination ranking serving table."""
    table = load_rankings(read_table(spark, folder, SERVED_TABLES["destination"]),
                          read_table(spark, folder, "rank_dumps"), "destination")
    return write_serving_table(table, out or new_work_dir(spark, "destination_rank_by_airport"))


def insert_statements(dumps: DataFrame, kind: str, keyspace: str) -> DataFrame:
    """One CQL INSERT per dump line with an airport, keeping the line's path and number."""
    lines = dump_lines(dumps, kind)
    codes = F.array_join(F.transform("codes", lambda c: F.concat(F.lit("'"), c, F.lit("'"))), ",")
    rank_col = RANK_COLUMNS[kind]
    statement = F.concat(
        F.lit(f"INSERT INTO {keyspace}.{CQL_TABLES[kind]} (airport, {rank_col}) VALUES ('"),
        F.col("airport"), F.lit("', ["), codes, F.lit("]);"))
    return lines.select("path", "line_no", statement.alias("statement"))


def write_with_text(rows: DataFrame, text_col: str, out: str) -> DataFrame:
    """Write rows as Parquet under `<out>/rows` and their `text_col` as text files under
    `<out>/text`; return the written rows.

    The rows are computed once: the text files are written from the stored table.
    """
    rows.write.mode("errorifexists").parquet(f"{out}/rows")
    stored = rows.sparkSession.read.parquet(f"{out}/rows")
    stored.select(text_col).write.mode("errorifexists").text(f"{out}/text")
    return stored


def carrier_rank_inserts(spark: SparkSession, folder: str, keyspace: str = DEFAULT_KEYSPACE,
                         out: str | None = None) -> DataFrame:
    """Carrier ranking dump lines as CQL INSERT statements, also written as text files."""
    stmts = insert_statements(read_table(spark, folder, "rank_dumps"), "carrier", keyspace)
    return write_with_text(stmts, "statement", out or new_work_dir(spark, "carrier_rank_inserts"))


def destination_rank_inserts(spark: SparkSession, folder: str, keyspace: str = DEFAULT_KEYSPACE,
                             out: str | None = None) -> DataFrame:
    """Destination ranking dump lines as CQL INSERT statements, also written as text files."""
    stmts = insert_statements(read_table(spark, folder, "rank_dumps"), "destination", keyspace)
    return write_with_text(stmts, "statement", out or new_work_dir(spark, "destination_rank_inserts"))


def merge_rankings(served: DataFrame, fresh: DataFrame, rank_col: str) -> DataFrame:
    """The serving table with fresh rankings replacing old ones; updated_at is the merge time."""
    updates = fresh.select("airport", rank_col, F.current_timestamp().alias("updated_at"))
    return upsert_by_key(served, updates, ["airport"])


def upsert_carrier_rankings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recompute carrier rankings from flight text files and merge them by airport.

    The merged table is written as a new version (under `out`) and returned.
    """
    fresh = rank_by_airport(read_table(spark, folder, "flight_files"), "carrier")
    table = merge_rankings(read_table(spark, folder, SERVED_TABLES["carrier"]), fresh, "carrier_rank")
    return write_serving_table(table, out or new_work_dir(spark, "carrier_rank_by_airport"))


def upsert_destination_rankings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recompute destination rankings from flight text files and merge them by airport."""
    fresh = rank_by_airport(read_table(spark, folder, "flight_files"), "destination")
    table = merge_rankings(read_table(spark, folder, SERVED_TABLES["destination"]), fresh,
                           "destination_rank")
    return write_serving_table(table, out or new_work_dir(spark, "destination_rank_by_airport"))


def refresh_rankings(export: DataFrame, served: dict[str, DataFrame], out: str) -> DataFrame:
    """Clean raw exports, rank carriers and destinations per origin, and merge both into their serving tables.

    Writes `<out>/flights`, the cleaned flight table, and a new version of each serving table,
    `<out>/carrier` and `<out>/destination`.  Returns both lists of every served airport.  A second run on
    its results changes no list.
    """
    spark, tables = export.sparkSession, []
    clean_flight_rows(data_rows(export)).write.parquet(f"{out}/flights")
    flights = spark.read.parquet(f"{out}/flights").withColumnsRenamed(LINE_TO_TABLE)
    for member, current in served.items():
        merged = merge_rankings(current, rank_flights_by_airport(flights, member), RANK_COLUMNS[member])
        tables.append(write_serving_table(merged, f"{out}/{member}").select("airport", RANK_COLUMNS[member]))
    return tables[0].join(tables[1], "airport", "full_outer")


def refresh_rankings_from_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole batch run from raw exports to both ranking serving tables."""
    served = {member: read_table(spark, folder, name) for member, name in SERVED_TABLES.items()}
    return refresh_rankings(read_table(spark, folder, "ontime_export"), served, out or new_work_dir(spark, "refreshed_rankings"))


def merge_route_delays(served: DataFrame, fresh: DataFrame) -> DataFrame:
    updates = fresh.withColumn("updated_at", F.current_timestamp())
    return upsert_by_key(served, updates, ["source", "destination"])


def upsert_route_mean_delay(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recompute route mean arrival delays and merge them into the route delay serving table.

    The merged table is written as a new version (under `out`) and returned.
    """
    fresh = route_mean_arrival_delay(read_flights(spark, folder))
    table = merge_route_delays(read_table(spark, folder, "served_route_delay"), fresh)
    return write_serving_table(table, out or new_work_dir(spark, "source_destination_mean_delay"))


def write_serving_table(table: DataFrame, out: str) -> DataFrame:
    """Write a serving table version to a new folder and return it as stored.

    A serving table is never overwritten in place (it may be read while it is
    written); each load or merge produces a new version folder.
    """
    table.write.mode("errorifexists").parquet(out)
    return table.sparkSession.read.parquet(out)


def changed_rankings(served: DataFrame, fresh: DataFrame, rank_col: str) -> DataFrame:
    """Airports whose served and fresh ranking lists differ: added, removed or changed."""
    old = served.select("airport", F.col(rank_col).alias("old_rank"), F.lit(True).alias("_in_old"))
    new = fresh.select("airport", F.col(rank_col).alias("new_rank"), F.lit(True).alias("_in_new"))
    both = old.join(new, "airport", "full_outer")
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    differs = ~F.coalesce(F.col("old_rank") == F.col("new_rank"), F.lit(False))
    return both.where(differs).select("airport", change.alias("change"), "old_rank", "new_rank")


def ranking_changes(spark: SparkSession, folder: str, member: str = "carrier") -> DataFrame:
    """Airports whose served carrier (or destination) ranking differs from a fresh one."""
    fresh = rank_by_airport(read_table(spark, folder, "flight_files"), member)
    rank_col = RANK_COLUMNS[member]
    return changed_rankings(read_table(spark, folder, SERVED_TABLES[member]), fresh, rank_col)


def ranking_dump_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The batch carrier ranking as dump lines `(ABC,{(X1),(Y2)})`, written as text."""
    ranking = rank_by_airport(read_table(spark, folder, "flight_files"), "carrier")
    lines = ranking_dump_lines(ranking, "carrier_rank")
    out = out or new_work_dir(spark, "ranking_dump_text")
    stored = write_with_text(lines, "line", out)
    # The ranking's schema goes beside the dump, so a reader knows what the lines hold.
    spark.createDataFrame([(ranking.schema.simpleString(),)], "schema string") \
        .coalesce(1).write.mode("errorifexists").text(f"{out}/schema")
    return stored


