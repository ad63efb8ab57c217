"""Mixing corpus sources to target weights by temperature.

Source weights are token shares raised to an exponent between 0 (all sources alike) and 1
(as found).  The exponent is found by bisection, so that the mix reaches a target entropy or
repeats no source more often than allowed.  The weights then become a token budget for each
source, spent on permutations of blocks of documents: whole blocks first, a part of the last.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import new_work_dir
from contrail.sources.tables import read_table

#: Each pass over the source table settles this many bisection steps at once.
LEVELS, PASSES = 5, 7


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def bisect_exponent(sources: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None,
                    budget_ratio: float = 1.0) -> float:
    """The exponent for a table with one row per source and its `share` of all tokens.

    With `target_entropy` (nats), the largest exponent whose weights have at least that entropy;
    otherwise the smallest exponent at which no source is repeated over `max_repeats` times when
    `budget_ratio` times the corpus is drawn.  1.0 if only the shares as found fit, 0.0 if all do.
    Each pass tests a grid of exponents in one aggregate and gets a single row back.
    """
    shares = sources.where("share > 0").select("share")
    # fits(exponent) is monotone: a higher entropy needs a lower exponent, fewer repeats a higher one.
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / 2**LEVELS
        grid = [low + i * step for i in range(2**LEVELS + 1)]
        sums = []
        for i, x in enumerate(grid):
            power = F.pow("share", F.lit(x))
            sums += [F.sum(power).alias(f"z{i}"), F.sum(power * F.log("share")).alias(f"l{i}"),
                     F.max(F.pow("share", F.lit(x - 1))).alias(f"r{i}")]
        row = shares.agg(*sums).first()
        if row["z0"] is None:
            return 1.0
        if target_entropy is not None:
            fits = [math.log(row[f"z{i}"]) - x * row[f"l{i}"] / row[f"z{i}"] >= target_entropy - 1e-12
                    for i, x in enumerate(grid)]
            last = max((i for i, ok in enumerate(fits) if ok), default=0)
            low, high = grid[last], grid[min(last + 1, len(grid) - 1)]
        else:
            fits = [budget_ratio * row[f"r{i}"] / row[f"z{i}"] <= max_repeats + 1e-12 for i in range(len(grid))]
            first = min((i for i, ok in enumerate(fits) if ok), default=len(grid) - 1)
            low, high = grid[max(first - 1, 0)], grid[first]
        if low == high:
            break
    return low if target_entropy is not None else high


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                max_repeats: float = 2.0, target_entropy: float | None = None, budget_ratio: float = 1.0,
                block_rows: int = 1024, seed: int = 0) -> DataFrame:
    """Draw a mix of `docs`: its rows, each as often as the mix takes it, with three more columns.

    `epoch` counts the passes over the source (0 for the first), `mix_position` is the share of the
    source's budget spent before the row's block, so that ordering by it interleaves the sources at
    their weights, and `mix_tokens` is the row's number of words.  The drawn words of a source never
    exceed its budget and miss it by less than one document.

    A null source counts as a source with an empty name.  Rows without words take no budget and come
    once with every draw of their block; a source with no words at all comes once, whole.  Repeated
    rows are drawn separately.  An empty table gives an empty mix.  Input columns with the names of
    the three new ones are replaced.
    """
    spark = docs.sparkSession
    sized = docs.drop("epoch", "mix_position", "mix_tokens").withColumns({
        "_source": F.coalesce(F.col(source_col), F.lit("")), "mix_tokens": word_count(F.col(text_col)),
        "_key": F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))})

    # Fine cells are counted first, so that one pass over the documents gives sources and blocks.
    # A source has a power of two of blocks; a key's low bits name its block at any such number.
    work = new_work_dir(spark, "mix")
    sized.groupBy("_source", F.pmod("_key", F.lit(2**20)).alias("_cell")).agg(
        F.sum("mix_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).write.parquet(f"{work}/cells")
    cells = spark.read.parquet(f"{work}/cells")
    cells.groupBy("_source").agg(F.sum("tokens").alias("source_tokens"), F.sum("rows").alias("rows")).withColumn(
        "_blocks", F.least(F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.col("rows") / block_rows, F.lit(1.0))))),
                           F.lit(2.0**20)).cast("long"),
    ).write.parquet(f"{work}/sources")
    sources = spark.read.parquet(f"{work}/sources")
    total = sources.agg(F.sum("source_tokens")).first()[0] or 0
    shares = sources.withColumn("share", F.col("source_tokens") / F.lit(float(max(total, 1))))
    exponent = bisect_exponent(shares, max_repeats, target_entropy, budget_ratio)
    norm = shares.where("share > 0").agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    quotas = shares.withColumn(
        "quota", F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / norm * total * budget_ratio).otherwise(0.0))

    # Every epoch permutes the blocks of a source; the running sum shows where the budget ends.
    order = Window.partitionBy("_source").orderBy("epoch", F.xxhash64(F.lit(seed + 1), "epoch", "_block"), "_block")
    blocks = (
        cells.join(quotas.drop("rows"), "_source").groupBy(
            "_source", "_blocks", "quota", "source_tokens", F.pmod("_cell", "_blocks").alias("_block"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("epoch", F.explode(F.sequence(
            F.lit(0), F.when(F.col("source_tokens") > 0, F.floor(F.col("quota") / F.col("source_tokens"))).otherwise(0).cast("int"))))
        .withColumn("start", F.sum("tokens").over(order) - F.col("tokens"))
        .where((F.col("start") < F.col("quota")) | (F.col("source_tokens") == 0))
        .withColumn("take", F.when(F.col("start") + F.col("tokens") > F.col("quota"), F.col("quota") - F.col("start")))
        .withColumn("mix_position", F.when(F.col("quota") > 0, F.col("start") / F.col("quota")).otherwise(0.0))
        .groupBy("_source", "_blocks", "_block")
        .agg(F.collect_list(F.struct("epoch", "mix_position", "take")).alias("_draws"))
    )
    blocks.write.parquet(f"{work}/blocks")

    # _blocks depends on the source alone; with both tables stored, Spark knows whether they are small.
    placed = sized.join(sources.select("_source", "_blocks"), "_source").withColumn("_block", F.pmod("_key", "_blocks"))
    drawn = placed.join(spark.read.parquet(f"{work}/blocks"), ["_source", "_blocks", "_block"]).withColumn(
        "_draw", F.explode("_draws"))
    out = [*[c for c in docs.columns if c not in ("epoch", "mix_position", "mix_tokens")], "epoch", "mix_position", "mix_tokens"]
    whole = drawn.where("_draw.take IS NULL").select("*", "_draw.epoch", "_draw.mix_position").select(*out)
    within = Window.partitionBy("_source", "_block", "epoch").orderBy(
        F.xxhash64(F.lit(seed + 2), "_key"), "_key").rowsBetween(Window.unboundedPreceding, 0)
    part = (
        drawn.where("_draw.take IS NOT NULL").select("*", "_draw.epoch", "_draw.mix_position")
        .withColumn("_spent", F.sum("mix_tokens").over(within)).where("_spent <= _draw.take").select(*out))
    return whole.unionByName(part)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The drawn documents of the whole table by id, source, epoch, position in the mix and words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
