"""Keyed upsert of a serving table: new rows replace old rows with the same key."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after replacing rows of `current` by `updates` on `keys`.

    Rows of `current` whose key is not updated are kept unchanged.  Applying the
    same updates twice gives the same table.  `updates` must hold one row per key
    and the columns of `current`.  One full outer join on the keys reads each
    side once.
    """
    keys = list(keys)
    values = [c for c in current.columns if c not in keys]
    old = current.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values])
    new = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in values],
                         F.lit(True).alias("_updated"))
    both = old.join(new, keys, "full_outer")
    updated = F.coalesce(F.col("_updated"), F.lit(False))
    return both.select(*keys, *[F.when(updated, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c)
                                for c in values])
