"""Serving-table loads and merges: idempotent, and keys missing from an update survive."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import rankings, serving, sql
from contrail.sources.rank_dumps import parse_ranking_lines
from contrail.sources.tables import read_table
from tests.helpers import assert_same, duck_rows, duck_views, rows_of


def test_loading_twice_changes_nothing(spark, odd_dir):
    served = read_table(spark, odd_dir, "served_carrier_rank")
    dumps = read_table(spark, odd_dir, "rank_dumps")
    once = serving.load_rankings(served, dumps, "carrier")
    twice = serving.load_rankings(once, dumps, "carrier")
    assert_same(rows_of(twice), rows_of(once))
    assert once.count() == once.select("airport").distinct().count()


def test_merge_keeps_missing_airports_and_is_repeatable(spark, small_dir):
    served = read_table(spark, small_dir, "served_carrier_rank")
    fresh = rankings.rank_by_airport(read_table(spark, small_dir, "flight_files"), "carrier")
    once = serving.merge_rankings(served, fresh, "carrier_rank")
    twice = serving.merge_rankings(once, fresh, "carrier_rank")
    def key_rank(df):
        return rows_of(df.select("airport", "carrier_rank"))

    assert_same(key_rank(twice), key_rank(once))
    kept = served.join(fresh, "airport", "left_anti")
    assert_same(rows_of(once.join(kept.select("airport"), "airport", "left_semi")), rows_of(kept))
    assert_same(rows_of(once.join(fresh.select("airport"), "airport", "left_semi").select("airport", "carrier_rank")),
                rows_of(fresh))


def test_upsert_route_mean_delay_matches_statement(spark, small_dir):
    got = serving.upsert_route_mean_delay(spark, small_dir).drop("updated_at")
    con = duck_views(small_dir)
    fresh = sql_route_means()
    want = duck_rows(con, f"""
        WITH fresh AS ({fresh})
        SELECT source, destination, mean_arrival_delay FROM fresh
        UNION ALL
        SELECT s.source, s.destination, s.mean_arrival_delay FROM served_route_delay s
        WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.source = s.source AND f.destination = s.destination)""")
    assert_same(rows_of(got), want)


def sql_route_means() -> str:
    return sql.load("route_mean_delay")


def test_dump_lines_round_trip(spark, small_dir):
    ranking = rankings.rank_by_airport(read_table(spark, small_dir, "flight_files"), "carrier")
    # Only codes that the dump pattern can read back (capital letters and digits).
    plain = ranking.where(F.col("airport").rlike("^[A-Z]{3}$")
                          & F.forall("carrier_rank", lambda c: c.rlike("^[A-Z0-9]{2}$")))
    lines = rankings.ranking_dump_lines(plain, "carrier_rank")
    back = parse_ranking_lines(lines, 2).select("airport", F.col("codes").alias("carrier_rank"))
    assert plain.count() > 0
    assert_same(rows_of(back), rows_of(plain))


def test_ranking_changes_of_identical_tables_is_empty(spark, small_dir):
    fresh = rankings.rank_by_airport(read_table(spark, small_dir, "flight_files"), "carrier")
    assert serving.changed_rankings(fresh, fresh, "carrier_rank").count() == 0
    served = fresh.limit(3)
    changes = serving.changed_rankings(served, fresh, "carrier_rank")
    assert changes.where(F.col("change") == "added").count() == fresh.count() - 3


def test_destination_ranking_changes(spark, small_dir):
    changes = serving.ranking_changes(spark, small_dir, "destination")
    fresh = rankings.rank_by_airport(read_table(spark, small_dir, "flight_files"), "destination")
    served = read_table(spark, small_dir, "served_destination_rank")
    same = served.join(fresh, served["airport"] == fresh["airport"]) \
        .where(served["destination_rank"] == fresh["destination_rank"]).count()
    everyone = served.select("airport").unionByName(fresh.select("airport")).distinct().count()
    assert changes.count() == everyone - same


def test_merge_jobs_store_a_new_version(spark, small_dir, tmp_path):
    out = str(tmp_path / "carrier_rank_v2")
    stored = serving.upsert_carrier_rankings(spark, small_dir, out)
    again = spark.read.parquet(out)
    assert_same(rows_of(again), rows_of(stored))
    served = read_table(spark, small_dir, "served_carrier_rank")
    assert stored.count() >= served.count()
