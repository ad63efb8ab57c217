"""Parsing and rounding expressions, checked row by row against plain Python."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from contrail.functions.format import fixed_decimals_text, round_half_even_decimal
from contrail.functions.parse import (
    accepted_line, complete_line, decoded_fields, parse_date, parse_decimal, parse_int, split_line,
)

DECIMAL_RE = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")


def py_decimal(text):
    if text is None or not DECIMAL_RE.fullmatch(text):
        return None
    return float(text)


def test_parsers(spark):
    # Odd values as they occur in flight lines: padding, signs, exponents, junk.
    texts = ["-3.00", " 7.00", "+3.00", "1e1", "12.5.0", "NA", "", "5.", ".5", "1E-2 ", "--1",
             "0700", "2400", "+12", "-0", "2008-02-29", "2008-02-30", "2008-2-3", "0700-01-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_decimal("t").alias("d"), parse_int("t").alias("i"),
                     parse_date("t").alias("dt")).collect()
    for r in rows:
        assert r.d == py_decimal(r.t), r
        want_int = int(r.t) if r.t is not None and re.fullmatch(r"[+-]?\d+", r.t) else None
        assert r.i == want_int, r
    dates = {r.t: r.dt for r in rows}
    assert str(dates["2008-02-29"]) == "2008-02-29"
    assert dates["2008-02-30"] is None and dates["2008-2-3"] is None
    assert str(dates["0700-01-01"]) == "0700-01-01"


def test_line_rules(spark):
    # Made-up flight lines, one per rule.
    lines = [
        "1,2008-01-01,AA,12,ORD,JFK,0700,-3.00,0900,1.00",     # complete
        "1,2008-01-01,AA,12,ORD,JFK,0700,false,0900,false",    # accepted, not complete
        "1,2008-01-01,AA,12,ORD,JFK,0700,12.5.0,0900,1.00",    # bad delay
        "1,2008-01-01,AA,12,ORD,JFK,0700,-3.00,0900",          # short
        "1,2008-01-01,AA,12,ORD,JFK,0700,-3.00,0900,1.00,x",   # long: accepted no, complete yes
        "1,2008-01-01,,12,ORD,JFK,0700,-3.00,0900,1.00",       # empty carrier
        "",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string").withColumn("f", split_line("line"))
    got = df.select(F.coalesce(accepted_line(F.col("f")), F.lit(False)).alias("acc"),
                    complete_line("line", F.col("f")).alias("comp"), *decoded_fields(F.col("f"))).collect()
    assert [r.acc for r in got] == [True, True, False, False, False, False, False]
    assert [r.comp for r in got] == [True, False, False, False, True, True, False]
    assert got[0].dep_time == 700 and got[0].dep_delay == -3.0 and got[0].carrier == "AA"
    assert got[1].dep_delay is None and got[2].dep_delay is None
    assert got[5].carrier is None and got[3].arr_delay is None


def py_round(x: float, places: int) -> Decimal:
    return Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)


@pytest.mark.parametrize("places", [2, 4, 6])
def test_rounding_matches_exact_binary_value(spark, places):
    # Ratios n/c cover exact halves (1/32), near-halves (1/160) and tiny values (1/20000).
    df = spark.range(1, 2001).select(F.col("id").alias("c")).crossJoin(
        spark.range(-30, 31).select(F.col("id").alias("n"))).union(
        spark.createDataFrame([(20000, 1), (20000, -1), (32, 1), (160, 1), (2000000, 1)], "c long, n long"))
    df = df.select("n", "c", (F.col("n") / F.col("c")).alias("q"))
    rows = df.select("n", "c", fixed_decimals_text("q", places).alias("t")).collect()
    bad = [(r.n, r.c, r.t) for r in rows if Decimal(r.t) != py_round(r.n / r.c, places)]
    assert bad == []


def test_decimal_column(spark):
    df = spark.createDataFrame([(1.0 / 32,), (1.0 / 160,), (-7.5,), (None,)], "x double")
    got = [r.d for r in df.select(round_half_even_decimal("x").alias("d")).collect()]
    assert got == [Decimal("0.0312"), Decimal("0.0063"), Decimal("-7.5000"), None]


@pytest.mark.parametrize("places", [2, 4, 6])
def test_rounding_text_keeps_sign_like_printf(spark, places):
    values = [-0.004, -0.00004, -0.0000004, 0.004, -1.005, 2.675, 1e-9, -1e-9, 123456.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(fixed_decimals_text("x", places).alias("t")).collect()]
    assert got == [f"%.{places}f" % v for v in values]


def test_out_of_range_integer_is_not_accepted(spark):
    # A made-up line whose flight number does not fit an INT.
    line = "1,2008-01-01,AA,99999999999,ORD,JFK,0700,-3.00,0900,1.00"
    df = spark.createDataFrame([(line,)], "line string").withColumn("f", split_line("line"))
    row = df.select(F.coalesce(accepted_line(F.col("f")), F.lit(False)).alias("acc"),
                    *decoded_fields(F.col("f"))).first()
    assert row.acc is False and row.flight_num is None


def test_parsers_on_random_text(spark):
    # Random short strings over digits, signs, dots, exponents, spaces and letters.
    rng = random.Random(12)
    alphabet = "0123456789+-.eE xA"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_decimal("t").alias("d"), parse_int("t").alias("i")).collect()
    for r in rows:
        assert r.d == py_decimal(r.t), r
        fits = re.fullmatch(r"[+-]?\d+", r.t) and -2**31 <= int(r.t) < 2**31
        assert r.i == (int(r.t) if fits else None), r
