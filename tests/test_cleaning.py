"""Raw CSV exports, flight text round trips, year partitioning and sampling."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from contrail.plans import cleaning
from contrail.plans.rankings import rank_by_airport
from contrail.schema import FLIGHT_TABLE_COLUMNS, LINE_FIELD_NAMES, LINE_TO_TABLE, RAW_EXPORT_COLUMNS
from contrail.sources.flight_text import read_flight_files, with_line_status
from contrail.sources.raw_export import read_raw_csv
from contrail.sources.tables import flights as read_flights
from tests.helpers import assert_same, rows_of


def _raw_row(**values) -> list[str]:
    row = [f"v{i}" for i in range(40)]
    for k, v in values.items():
        row[RAW_EXPORT_COLUMNS.index(k)] = v
    return row


def _csv(row) -> str:
    return ",".join(v if v.startswith('"') else v for v in row)


def test_raw_csv_files(spark):
    # Made-up export files; the city field holds a quoted comma.
    folder = tempfile.mkdtemp(prefix="raw-")
    header = ",".join(c.upper() for c in RAW_EXPORT_COLUMNS)
    good = _raw_row(day_of_week="3", fl_date="2008-01-02", unique_carrier='"A""A"', fl_num="12", origin="ORD",
                    origin_city_name='"Chicago, IL"', dest="JFK", dep_time="0700", dep_delay="-3.00",
                    arr_time="0905", arr_delay="")
    short = good[:20]
    long_row = good + ["extra"]
    with open(os.path.join(folder, "a_2007.csv"), "w") as f:
        f.write(header + "\n" + _csv(good) + "\n")
    with open(os.path.join(folder, "b_2008.csv"), "w") as f:
        f.write(header + "\n" + "\n".join([_csv(good), _csv(short), _csv(long_row)]) + "\n")
    everything = read_raw_csv(spark, folder)
    assert everything.count() == 4
    rows = read_raw_csv(spark, folder, "2008")
    assert rows.count() == 3
    typed = cleaning.clean_flight_rows(rows).collect()
    first = typed[0]
    assert (first.day_of_week, str(first.dep_date), first.carrier, first.flight_num, first.origin, first.dest,
            first.dep_time, first.dep_delay, first.arr_time, first.arr_delay) == \
        (3, "2008-01-02", "AA", 12, "ORD", "JFK", 700, -3.0, 905, None)
    assert [r.dest for r in typed] == ["JFK", "JFK", "JFK"]
    assert typed[1].dep_time is None and typed[1].arr_delay is None
    stored = cleaning.clean_csv_folder(spark, folder, os.path.join(tempfile.mkdtemp(prefix="clean-"), "t"), "2008")
    assert_same(rows_of(stored), rows_of(cleaning.clean_flight_rows(rows)))
    as_text = cleaning.clean_csv_folder(spark, folder, os.path.join(tempfile.mkdtemp(prefix="clean-"), "t"),
                                        "2008", as_text=True)
    assert as_text.count() == 3
    text = cleaning.export_text_lines(rows.withColumn("src_row", F.lit(2))).collect()
    assert text[0].line == "3,2008-01-02,AA,12,ORD,JFK,0700,-3.00,0905,false"
    assert text[1].line == "3,2008-01-02,AA,12,ORD,JFK,false,false,false,false"


def test_export_round_trip(spark, odd_dir):
    flights = read_flights(spark, odd_dir)
    lines = cleaning.flight_text_lines(flights)
    back = with_line_status(lines).where("accepted").select(
        *[F.col(c).alias(LINE_TO_TABLE.get(c, c)) for c in LINE_FIELD_NAMES])
    odd_code = F.lit(False)
    for c in ("airline", "origin", "dest"):
        odd_code = odd_code | F.coalesce(F.col(c).contains(",") | F.col(c).contains('"') | (F.col(c) == ""),
                                         F.lit(False))
    assert_same(rows_of(back), rows_of(flights.where(~odd_code)))
    assert lines.count() == flights.count()


def test_year_partitions(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="by-year-")
    target = os.path.join(out, "t")
    cleaning.write_by_year(read_flights(spark, odd_dir), target)
    names = set(os.listdir(target))
    assert "year=__HIVE_DEFAULT_PARTITION__" in names and "year=2008" in names
    back = spark.read.parquet(target)
    expected = read_flights(spark, odd_dir).withColumn("year", F.year("dep_date"))
    assert_same(rows_of(back.select(*FLIGHT_TABLE_COLUMNS, "year")), rows_of(expected))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        back.where(F.col("year") == 2008).explain("formatted")
    assert "PartitionFilters: [isnotnull(year" in buf.getvalue()


def test_sample_is_a_sub_multiset(spark, odd_dir):
    flights = read_flights(spark, odd_dir)
    total = flights.count()
    for n in (5, total + 10):
        sample = rows_of(cleaning.flight_sample(flights, n))
        assert sum(sample.values()) == min(n, total)
        assert not (sample - rows_of(flights))


def test_quarantine_holds_every_other_line(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="parsed-"), "t")
    accepted = cleaning.parse_flight_files(spark, odd_dir, out)
    rejected = spark.read.parquet(out).where(F.col("status") == "rejected")
    lines = spark.read.parquet(os.path.join(odd_dir, "flight_files.parquet"))
    named = lines.where(F.substring_index("path", "/", -1).startswith("flights_"))
    assert accepted.count() + rejected.count() == named.count()
    assert rejected.where(F.col("line").isNull()).count() == 0
    assert Counter(r.status for r in spark.read.parquet(out).select("status").collect()).keys() == \
        {"accepted", "rejected"}


def test_flight_files_folder(spark, tmp_path):
    # Made-up flight text files and a summary file in one folder.
    (tmp_path / "flights_200801_0").write_text("2,2008-01-01,AA,1,ORD,JFK,0800,5,1100,10\n"
                                               "2,2008-01-01,UA,2,ORD,JFK,0900,-2,1200,-5\n")
    (tmp_path / "stats_200801.txt").write_text("summary,2,rows,ok\n")
    lines = read_flight_files(spark, str(tmp_path))
    assert lines.count() == 2
    got = {r.airport: r.carrier_rank for r in rank_by_airport(lines, "carrier").collect()}
    assert got == {"ORD": ["UA", "AA"]}
