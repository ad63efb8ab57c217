"""Keyed aggregates over flights.

All are hash aggregations with a map-side partial step, so a hot key (a hub
airport holding a large share of the rows) is reduced to one partial row per
input partition before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schema import FLIGHT_TABLE_COLUMNS


def complete_rows(flights: DataFrame) -> DataFrame:
    """Rows of the typed flight table with all ten columns non-null (NaN is a value)."""
    return flights.where(reduce(and_, [F.col(c).isNotNull() for c in FLIGHT_TABLE_COLUMNS]))


def endpoint_counts(df: DataFrame, origin: str = "origin", dest: str = "dest",
                    out: str = "flights") -> DataFrame:
    """Per airport, the number of non-null origin or destination mentions."""
    ends = df.select(F.explode(F.array(F.col(origin), F.col(dest))).alias("airport"))
    return ends.where(F.col("airport").isNotNull()).groupBy("airport").agg(F.count("*").alias(out))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str,
                count_out: str | None = None) -> DataFrame:
    """Per key, the mean of `value` over its non-null values (and their count)."""
    aggs: list[Column] = [F.avg(value).alias(out)]
    if count_out:
        aggs.append(F.count(value).alias(count_out))
    return df.groupBy(*keys).agg(*aggs)


def sum_count_by_key(df: DataFrame, keys: Sequence[str], value: str,
                     sum_out: str = "total", count_out: str = "n") -> DataFrame:
    """Per key, the sum and count of non-null `value`, in one aggregate."""
    return df.groupBy(*keys).agg(F.sum(value).alias(sum_out), F.count(value).alias(count_out))
