"""Finding benchmark passages in training documents with spaced seeds.

A seed is a fixed mask over neighbouring words that skips some positions.  Hashes of the words
under the masks are joined between documents and benchmark items, so a passage is still found
when words at skipped positions were replaced.  Each hit fixes an alignment of item and
document, which is then compared word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import PUNCTUATION, word_hashes
from contrail.sources.tables import read_table

_LONG = [(0, 1, 2, 4, 6, 7), (0, 1, 3, 4, 5, 8), (0, 1, 7, 9, 10, 11)]
#: By words of a passage and how many of them may be replaced: positions that count.  Found by trying
#: all replacements; whichever words they hit, one mask fits somewhere between them.
MASKS = {
    (5, 1): [(0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)],
    (8, 1): [(0, 1, 2, 4, 5), (0, 1, 2, 3, 4)],
    (10, 2): [(0, 1, 2, 4, 5), (0, 1, 3, 6, 7), (0, 1, 2, 3, 4)],
    (15, 3): _LONG,
    (20, 4): _LONG,
}
#: A benchmark with at most this many seeds (about 50 bytes each) is broadcast; larger ones are shuffled.
BROADCAST_SEEDS = 500_000


def masks_for(words: int, min_match: float) -> list[tuple[int, ...]]:
    """Masks that find a passage of so many words wherever at least `min_match` of them agree."""
    replaced = words - math.ceil(words * min_match)
    fitting = [known for known in MASKS if known[0] <= words and known[1] >= replaced]
    # Replaced words leave an unbroken run at least as long as if they were spread evenly.
    return MASKS[max(fitting)] if fitting else [tuple(range(max(1, words // (replaced + 1))))]


def _seeds(words: DataFrame, masks: dict[tuple[int, ...], Column]) -> DataFrame:
    """One row for each position and mask that fits into the array `h`: its columns, `at` and `seed`.

    A mask is used for the rows that fulfil its condition.
    """
    at = words.select("*", F.posexplode_outer("h").alias("at", "first"))
    hashes = [
        F.when(used & (F.col("at") + mask[-1] < F.size("h")),
               F.xxhash64(F.lit(i), "first", *[F.get("h", F.col("at") + p) for p in mask[1:]])).alias(f"mask{i}")
        for i, (mask, used) in enumerate(masks.items())
    ]
    ids = [*words.columns, "at"]
    return at.select(*ids, *hashes).unpivot(ids, [f"mask{i}" for i in range(len(masks))], "mask", "seed").where(
        "seed IS NOT NULL").drop("mask")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 20,
               min_match: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: `id_col`, `item_id`, `matched` and `item_words`.

    An item is found where, in some alignment with the document, at least `min_match` of `window`
    successive words agree; items with fewer words than the window must agree in that share of all
    their words, so those with under five words must stand there word for word.  `matched` is
    the largest number of agreeing words over the whole item.  One row per document id and item:
    documents with the same id (or a null id) are reported together.  Null and empty texts are
    found nowhere and contain nothing; other columns of either table are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), word_hashes(F.col(item_text_col), PUNCTUATION).alias("h"))
    span = F.least(F.size("h"), F.lit(window))
    lengths: dict[tuple[int, ...], list[int]] = {}  # that occur, by mask; at most `window` different ones
    for row in items.select(span.alias("n")).where("n > 0").distinct().orderBy("n").collect():
        for mask in masks_for(row["n"], min_match):
            lengths.setdefault(mask, []).append(row["n"])
    lengths = lengths or {(0,): []}
    item_seeds = _seeds(items, {mask: span.isin(found) for mask, found in lengths.items()}).select(
        "seed", "item_id", F.xxhash64("h").alias("item"), F.size("h").alias("item_n"), F.col("at").alias("item_at")).distinct()
    item_words = items.select(F.xxhash64("h").alias("item"), F.col("h").alias("item_h")).dropDuplicates(["item"])
    words = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("doc"), word_hashes(F.col(text_col), PUNCTUATION).alias("h"))
    seeds = _seeds(words, dict.fromkeys(lengths, F.lit(True)))
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    if item_seeds.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        # The items have no more words than seeds.
        item_words = F.broadcast(item_words)
        hits = seeds.join(F.broadcast(item_seeds), "seed").select("_id", "h", "item_id", "item", "item_n", shift)
    else:
        # Seeds are shuffled without the words of their text, which only hits need.
        hits = seeds.select("doc", "at", "seed").join(item_seeds, "seed").select(
            "doc", "item_id", "item", "item_n", shift).distinct().join(words, "doc")

    # Only the part of the document under the item is kept; `lead` words of the item lie before its start.
    lead = F.greatest(-F.col("shift"), F.lit(0))
    aligned = hits.select(
        "_id", "item_id", "item", lead.alias("lead"),
        F.slice("h", F.greatest("shift", F.lit(0)) + 1, F.col("item_n") - lead).alias("doc_h"),
    ).distinct().join(item_words, "item")
    same = F.transform("item_h", lambda w, i: F.when(
        (i >= F.col("lead")) & F.get("doc_h", i - F.col("lead")).eqNullSafe(w), 1).otherwise(0))
    # The generator keeps the comparison from being repeated wherever its result is used.
    compared = aligned.select("_id", "item_id", F.inline(F.array(F.struct(same.alias("same")))))
    span = F.least(F.lit(window), F.size("same"))
    total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("same") - span + 1), lambda i: total(F.slice("same", i, span))))
    return (
        compared.where(total(F.col("same")) >= F.ceil(span * min_match))
        .where(best >= F.ceil(span * min_match))
        .groupBy(F.col("_id").alias(id_col), "item_id")
        .agg(F.max(total(F.col("same"))).alias("matched"), F.max(F.size("same")).alias("item_words"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose text holds a benchmark item, as `find_leaks` finds them.

    Rows are told apart by their text, so null or repeated ids do no harm.  All columns and all
    other rows stay, those with a null or empty text included.
    """
    digest = F.sha2(text_col, 256)
    found = find_leaks(docs.select(digest.alias("digest"), F.col(text_col).alias("text")), benchmark, "digest")
    return docs.join(found.select("digest").distinct(), digest == F.col("digest"), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
