"""Micro-batch sinks written with foreachBatch.

Every sink writes batch N to its own folder `<out>/batch_id=N`, overwriting that
folder on a replay, so a restarted query that re-runs a batch leaves exactly
one copy of its output (idempotent per batch id).

* snapshot: the whole current result (a small ranking) per batch; readers take
  the latest batch.
* changelog: the rows whose values changed in the batch; readers take, per key,
  the newest row.  Every 16th batch also takes over all older rows that are still
  current, so that the folders before it are no longer needed.
* serving: a keyed table merged with each batch's rows; batch N reads the
  latest version before N, so replays rebuild the same version.

Folders that newer ones replace are removed, so storage does not grow with the number of
batches.  A query removes only folders that it wrote since it was started, and never those of the last
two batches: a replay needs the one before it, and readers may still use it.  Every restart
therefore leaves a few old folders behind, which change no result.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.upsert import upsert_by_key

BATCH = "batch_id"
#: Batches from one to the next that takes over all current rows of a changelog.
COMPACTED_EVERY = 16


def batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(out, batch_id))


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:  # the folder does not exist (yet)
        if any(s in str(err) for s in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "Unable to infer schema")):
            return None
        raise


def stored_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`, or one without rows if no batch has been written there."""
    stored = _read_if_exists(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored


class BatchFolders:
    """The batch folders of one output that the running query has written."""

    def __init__(self, out: str):
        self.out, self.written = out, set()

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.out, batch_id)
        self.written.add(batch_id)

    def remove_before(self, spark: SparkSession, batch_id: int) -> None:
        """Remove the folders of earlier batches, as far as this query wrote them."""
        for old in sorted(b for b in self.written if b < batch_id):
            path = spark._jvm.org.apache.hadoop.fs.Path(batch_path(self.out, old))
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            self.written.discard(old)

    def write_version(self, df: DataFrame, batch_id: int) -> None:
        """Write a version that replaces all before it, and remove those before the last one."""
        self.write(df, batch_id)
        self.remove_before(df.sparkSession, batch_id - 1)


def latest_snapshot(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The rows of the latest batch folder (optionally only batches before `before`); None without batches.

    Micro-batch ids are consecutive, so batch N first looks for version N-1
    directly; only when that is missing (a first run, or a new output folder) are
    the existing versions listed.
    """
    if before is not None and before > 0:
        previous = _read_if_exists(spark, batch_path(out, before - 1))
        if previous is not None:
            return previous
    versions = _read_if_exists(spark, out)
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col(BATCH) < before)
    last = versions.agg(F.max(BATCH)).first()[0]
    if last is None:
        return None
    return versions.where(F.col(BATCH) == last).drop(BATCH)


def newest_rows(rows: DataFrame, keys: Sequence[str], newest: Sequence[str]) -> DataFrame:
    """Per key, the row with the highest values of the columns `newest`, compared in their order.

    Nulls in keys are equal to each other.  All columns keep their names; the aggregate keeps one
    row per key and input partition before it shuffles.
    """
    rest = [c for c in rows.columns if c not in keys and c not in newest]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*newest, *rest)).alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in rows.columns])


def latest_per_key(spark: SparkSession, out: str, keys: Sequence[str], newest: Sequence[str] = (BATCH,)) -> DataFrame | None:
    """Per key, the newest row of all batches: by default that of the latest batch; None without batches."""
    versions = _read_if_exists(spark, out)
    return None if versions is None else newest_rows(versions, keys, newest).drop(BATCH)


def snapshot_sink(out: str, transform: Callable[[DataFrame], DataFrame],
                  on_result: Callable[[DataFrame], None] | None = None):
    """foreachBatch handler writing transform(current result) as batch N's snapshot."""
    folders = BatchFolders(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folders.write_version(transform(batch), batch_id)
        if on_result is not None:
            on_result(batch.sparkSession.read.parquet(batch_path(out, batch_id)))
    return handle


def changelog_sink(out: str, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame] = lambda df: df,
                   newest: Sequence[str] = (BATCH,), every: int = COMPACTED_EVERY):
    """foreachBatch handler writing the batch's changed rows, one per key, under its batch id.

    `newest` are the columns that tell which of two rows with the same key is current.
    """
    folders = BatchFolders(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, changed = batch.sparkSession, transform(batch)
        before = _read_if_exists(spark, out) if batch_id and batch_id % every == 0 else None
        if before is not None:
            older = before.where(F.col(BATCH) < batch_id).select(*changed.columns, BATCH)
            both = older.unionByName(changed.withColumn(BATCH, F.lit(batch_id).cast(before.schema[BATCH].dataType)))
            changed = newest_rows(both, keys, newest).drop(BATCH)
        folders.write(changed, batch_id)
        # The batch before this one is complete now, so what it or an earlier one took over can go.
        folders.remove_before(spark, (batch_id - 1) // every * every)
    return handle


def serving_upsert(spark: SparkSession, folders: BatchFolders, initial: DataFrame | None, updates: DataFrame,
                   keys: Sequence[str], batch_id: int) -> None:
    """Write version `batch_id` of a serving table: the previous version merged with updates."""
    previous = latest_snapshot(spark, folders.out, before=batch_id)
    if previous is None:
        previous = initial
    merged = updates if previous is None else upsert_by_key(previous, updates.select(*previous.columns), keys)
    folders.write_version(merged, batch_id)


def format_writer(fmt: str, mode: str = "append", **options: str) -> Callable[[DataFrame, int], None]:
    """A publisher that writes each batch's rows with `df.write.format(fmt)`.

    For a key-value store whose writes replace rows by key (an upsert), such as
    `format_writer("org.apache.spark.sql.cassandra", keyspace="ontime",
    table="carrier_rank_by_airport")` with the Cassandra connector on the
    classpath, writing the changed rows of every batch keeps the store current;
    replays write the same rows again and change nothing.
    """
    def publish(rows: DataFrame, batch_id: int) -> None:
        rows.write.format(fmt).mode(mode).options(**options).save()
    return publish
