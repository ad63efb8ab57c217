"""Heavy hitters with bounded memory: a Misra-Gries summary kept as a small table.

The summary holds at most `capacity` (item, counter) rows plus the total count
T of items seen.  Merging (Agarwal et al., "Mergeable summaries", 2012): add
counters per item, then, if more than `capacity` items remain, subtract the
(capacity+1)-th largest counter from all and drop those not above zero.  For
every item the true count c satisfies

    counter <= c <= counter + (T - sum of counters) / (capacity + 1),

so `estimate = counter + (T - sum)/(capacity + 1)` never undercounts and
overcounts by at most T / (capacity + 1).  With capacity 1000 the error is
below 0.1% of T.

Batch counts are aggregated by Spark first (distributed, one row per item and
batch), and only the merged summary, bounded by `capacity`, is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CAPACITY = 1000


def merge_counts(summary: DataFrame | None, counts: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Merge (item, counter) rows into a summary and shrink it to `capacity` rows."""
    rows = counts if summary is None else summary.unionByName(counts)
    merged = rows.groupBy("item").agg(F.sum("counter").alias("counter"))
    # The (capacity+1)-th largest counter is the amount every counter loses.
    ordered = Window.orderBy(F.col("counter").desc(), F.col("item").asc())
    head = merged.orderBy(F.col("counter").desc(), F.col("item").asc()).limit(capacity + 1) \
        .withColumn("_pos", F.row_number().over(ordered))
    cut = head.where(F.col("_pos") == capacity + 1).select(F.col("counter").alias("_cut"))
    kept = head.where(F.col("_pos") <= capacity).drop("_pos")
    # One scalar reaches the driver: the counter to subtract.
    cut_value = cut.first()
    if cut_value is None:
        return kept
    return (kept.withColumn("counter", F.col("counter") - F.lit(cut_value["_cut"]))
            .where(F.col("counter") > 0))


def heavy_hitters(summary: DataFrame, total: int, share: float, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Items whose estimated count reaches `share` of the total, with the estimate."""
    slack = summary.agg(F.sum("counter")).first()[0] or 0
    spread = (total - slack) / (capacity + 1)
    est = summary.select("item", (F.col("counter") + F.lit(spread)).alias("estimate"))
    return est.where(F.col("estimate") >= share * total)
