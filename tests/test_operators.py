"""Operators against plain-Python versions on seeded random rows (ties, NULLs, repeats)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.operators.aggregate import endpoint_counts
from contrail.operators.ranking import ranked_members, top_k
from contrail.operators.upsert import upsert_by_key


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_upsert_matches_dict_merge(spark, seed):
    rng = random.Random(seed)
    current = {f"K{i}": (rng.randint(0, 5), f"old{i}") for i in rng.sample(range(40), 25)}
    updates = {f"K{i}": (rng.randint(0, 5), f"new{i}") for i in rng.sample(range(40), 15)}
    cur = spark.createDataFrame([(k, *v) for k, v in current.items()], "key string, a int, b string")
    upd = spark.createDataFrame([(k, *v) for k, v in updates.items()], "key string, a int, b string")
    got = {r.key: (r.a, r.b) for r in upsert_by_key(cur, upd, ["key"]).collect()}
    assert got == {**current, **updates}


@pytest.mark.parametrize("seed", [4, 5])
def test_ranked_members_matches_sorting(spark, seed):
    rng = random.Random(seed)
    rows = [(f"G{rng.randint(0, 5)}", f"M{rng.randint(0, 30):02d}",
             None if rng.random() < 0.1 else float(rng.randint(-3, 3))) for _ in range(400)]
    rows = list({(g, m): (g, m, v) for g, m, v in rows}.values())
    df = spark.createDataFrame(rows, "g string, m string, v double")
    got = {r.g: r.ranked for r in ranked_members(
        df, ["g"], "m", [F.col("v").asc_nulls_first(), F.col("m").asc()], 4, "ranked").collect()}
    want = defaultdict(list)
    for g, m, v in rows:
        want[g].append((v is not None, v if v is not None else 0.0, m))
    assert got == {g: [m for _, _, m in sorted(xs)[:4]] for g, xs in want.items()}


def test_top_k_and_endpoint_counts(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["A", "B", "C", "D", None]), rng.choice(["A", "B", "E", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "origin string, dest string")
    counts = defaultdict(int)
    for o, d in rows:
        for a in (o, d):
            if a is not None:
                counts[a] += 1
    got = [(r.rank, r.airport, r.flights) for r in
           top_k(endpoint_counts(df), [F.col("flights").desc(), F.col("airport").asc()], 3).orderBy("rank").collect()]
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert got == [(i + 1, a, n) for i, (a, n) in enumerate(want)]
