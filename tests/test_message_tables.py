"""Message streams over a table stored as one file and as a folder of part files."""

from __future__ import annotations

import pytest

from contrail.operators.aggregate import complete_rows
from contrail.schema import FLIGHT_TABLE_SCHEMA
from contrail.session import new_work_dir
from contrail.sources.tables import read_table
from contrail.streaming import queries
from tests.helpers import assert_same, rows_of


@pytest.fixture(scope="module")
def parts_dir(spark, small_dir):
    folder = new_work_dir(spark, "parts")
    read_table(spark, small_dir, "flight_events").repartition(3).write.parquet(f"{folder}/flight_events.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "busiest_airports_stream", "carrier_rank_stream", "route_delay_totals_stream", "airport_traffic_stream",
    "dedup_flight_messages_stream", "ingest_flight_stream"])
def test_part_files_give_the_same_rows(spark, small_dir, parts_dir, name):
    run = getattr(queries, name)
    assert_same(rows_of(run(spark, parts_dir)), rows_of(run(spark, small_dir)))


def test_ingest_keeps_one_row_per_partition_and_offset(spark, small_dir):
    # Made up for the test: every message once more, under another topic.
    from pyspark.sql import functions as F
    folder = new_work_dir(spark, "topics")
    messages = read_table(spark, small_dir, "flight_events")
    messages.unionByName(messages.withColumn("topic", F.lit("other"))).write.parquet(f"{folder}/flight_events.parquet")
    assert queries.ingest_flight_stream(spark, folder).count() == queries.ingest_flight_stream(spark, small_dir).count()


def test_nan_delays_are_complete(spark):
    import datetime as dt
    rows = [(1, dt.date(2008, 1, 1), "AA", 1, "AAA", "BBB", 900, float("nan"), 1000, 5.0),
            (1, dt.date(2008, 1, 1), "AA", 1, "AAA", "BBB", 900, None, 1000, 5.0)]
    assert complete_rows(spark.createDataFrame(rows, FLIGHT_TABLE_SCHEMA)).count() == 1
