"""Global and per-group top-k.

Global top-k sorts with a limit, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition (TakeOrderedAndProject), so no task
ever sees more than k rows per input partition.  Per-group top-k uses
`row_number()` under a filter, which Spark plans with a partial WindowGroupLimit
before the shuffle, so each group ships at most k rows per input partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows in `order`, numbered 1..k in `rank_col` (INT)."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so its single partition is small by construction.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order))) \
        .select(rank_col, *df.columns)


def ranked_members(df: DataFrame, group: Sequence[str], member: str, order: Sequence[Column],
                   k: int, out: str) -> DataFrame:
    """Per group, the first `k` members in `order` as an ordered array in `out`.

    `order` must end with a tie-breaker that makes the order total (usually the
    member code), so the result does not depend on partitioning.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)
    return (ranked.groupBy(*group)
            .agg(F.array_sort(F.collect_list(F.struct("_pos", member))).alias("_items"))
            .select(*group, F.transform("_items", lambda x: x[member]).alias(out)))

