"""Toxicity of texts from averaged subword embeddings.

A word is the bag of its character n-grams, so misspelt and unseen words share most of their
vectors with known ones.  The vectors of a passage of about eight words are averaged and go into a
linear softmax; vectors and softmax are trained together.  A text is as toxic as its most toxic
passage, so a few words count in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrays import code_points, letter_table, letters, text_slices
from contrail.sources.tables import read_table

PASSAGE_WORDS, SIZES, BUCKETS, DIMENSIONS = 8, (3, 4, 5), 1 << 18, 12
#: Labelled texts that the model is fitted on, at most, for each label, and their characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 1500, 2_500_000
#: Bytes of text that a task scores at a time; its arrays take some eighty times as much.
SCORED = 600_000


def passages(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """n-gram buckets, the passage of each, and the text of each passage.

    A text has its words dealt into passages of equal length; one without words has no passage.
    """
    codes, ends = code_points(data, offsets)
    chars = np.zeros(len(codes) + len(offsets) + max(SIZES), np.uint32)  # a gap before and after every text
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    chars[np.arange(len(codes)) + text_of + 1] = letters(codes, table)
    owner = np.zeros(len(chars), np.int64)
    owner[np.arange(len(codes)) + text_of + 1] = text_of
    is_letter = chars > 0
    begins = is_letter.copy()
    begins[1:] &= ~is_letter[:-1]
    word = np.cumsum(begins) - 1
    text_of_word = owner[begins]
    words = np.bincount(text_of_word, minlength=len(offsets) - 1)
    parts = -(-words // PASSAGE_WORDS)
    first_word, first_part = np.cumsum(words) - words, np.cumsum(parts) - parts
    local = np.arange(len(text_of_word)) - first_word[text_of_word]
    passage = first_part[text_of_word] + local * parts[text_of_word] // np.maximum(words[text_of_word], 1)

    # An n-gram lies in one word; it may begin with the gap before it or end with the gap after it.
    mixed = chars.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    rolled, inside, grams, homes = mixed[:-max(SIZES)].copy(), np.ones(len(chars) - max(SIZES), bool), [], []
    n = len(rolled)
    for size in range(2, max(SIZES) + 1):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + mixed[size - 1:n + size - 1]
        if size > 2:
            inside &= is_letter[size - 2:n + size - 2]
        if size in SIZES:
            at = np.flatnonzero(inside)
            grams.append((rolled[at] >> np.uint64(64 - 18)).astype(np.int32))
            homes.append(passage[word[at + 1]])
    return np.concatenate(grams), np.concatenate(homes), np.repeat(np.arange(len(parts)), parts)


def fit(texts: list[str], labels: list[int], rounds: int = 50, rate: float = 1000.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train vectors and softmax; return what each n-gram adds to the log-odds, and the constant.

    Every round takes the passage of each text that looks most toxic so far, and moves vectors and
    softmax weights down the gradient of their cross-entropy, with both labels weighing alike.
    Plain steps with momentum keep n-grams of a single text small.  The gradient is added up over
    about a million letters at a time, which bounds the memory of a step.  Without texts of both kinds,
    every text gets the one label there is.
    """
    y = np.array(labels, np.float64)
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS, np.float32), 4.0 if y.sum() else -4.0
    parts, owners, table, first = [], [], letter_table(), 0
    for start, _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        g, h, o = passages(data, offsets, table)
        parts.append((slice(first, first + len(o)), g, h.astype(np.int32)))
        owners.append(o + start)
        first += len(o)
    owner = np.concatenate(owners)
    sizes = np.concatenate([np.maximum(np.bincount(h, minlength=at.stop - at.start), 1) for at, _, h in parts])
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    rng = np.random.default_rng(seed)
    vectors, out, bias = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.3, (DIMENSIONS, 2)), np.zeros(2)
    pull = [np.zeros_like(vectors), np.zeros_like(out), np.zeros(2)]
    for _ in range(rounds):
        toward = out[:, 1] - out[:, 0]
        odds = vectors @ toward
        score = np.concatenate([np.bincount(h, odds[g], at.stop - at.start) for at, g, h in parts]) / sizes + bias[1] - bias[0]
        order = np.lexsort((score, owner))
        top = order[np.flatnonzero(np.diff(owner[order], append=-1))]  # the last of each text
        error = np.zeros(first)
        error[top] = (1 / (1 + np.exp(-score[top])) - y[owner[top]]) * weight[owner[top]]
        per_gram = np.zeros(BUCKETS)
        for at, g, h in parts:
            used = (error[at] != 0)[h]
            per_gram += np.bincount(g[used], (error[at] / sizes[at])[h[used]], BUCKETS)
        slope, total = vectors.T @ per_gram, error.sum()
        for i, grad in enumerate((np.outer(per_gram, toward), np.stack([-slope, slope], 1), np.array([-total, total]))):
            pull[i] *= 0.9
            pull[i] += grad
        vectors *= 0.997
        vectors -= rate * pull[0]
        out, bias = out - 0.1 * pull[1], bias - 0.5 * pull[2]
    return (vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """At most 1500 texts of each label, picked by a hash of the id, with at most 2.5 million characters a label.

    `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1).  Ids are picked first, so that
    only the picked texts travel.  Texts of over 50,000 characters are not used for training.
    """
    sized = docs.select("doc_id", F.length("text").alias("n")).where(F.col("n").between(1, SAMPLE_CHARS // 50)).join(labels, "doc_id")
    picked = []
    for label in (0, 1):
        left = SAMPLE_CHARS
        for row in sized.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS).collect():
            left -= row["n"]
            if left >= 0:
                picked.append((row["doc_id"], label))
    ids = docs.sparkSession.createDataFrame(picked, T.StructType([docs.schema["doc_id"], T.StructField("toxic", T.IntegerType())]))
    rows = docs.where(F.length("text").between(1, SAMPLE_CHARS // 50)).join(
        F.broadcast(ids), "doc_id").select("text", "toxic").distinct().collect()  # at most 3000 ids
    rows.sort()
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text") -> DataFrame:
    """`docs` with a `toxicity` between 0 and 1 for every row; from 0.5 on, a text counts as toxic.

    Null texts and texts without letters have the toxicity 0.  Repeated rows score alike.  An input
    column named toxicity is replaced.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB, whatever the input
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, bias = shared.value
        table = letter_table()
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(text_col), SCORED):
                rows, found = batch.slice(start, end - start), np.zeros(end - start)
                g, h, owner = passages(data, offsets, table)
                if len(owner):
                    mean = np.bincount(h, odds[g], len(owner)) / np.maximum(np.bincount(h, minlength=len(owner)), 1)
                    np.maximum.at(found, owner, 1 / (1 + np.exp(-np.clip(mean + bias, -50, 50))))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found)], [*rows.schema.names, "toxicity"])

    return docs.mapInArrow(score, schema)


def id_hash(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string"))


def learned_toxicity(spark: SparkSession, folder: str) -> tuple[np.ndarray, float]:
    """The model of the labelled documents, without those held out for testing."""
    labels = read_table(spark, folder, "labels").where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    docs = read_table(spark, folder, "documents").where(F.pmod(id_hash(F.col("doc_id")), F.lit(5)) != 0)
    return fit(*labelled_sample(docs.select("doc_id", "text"), labels))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for every document, and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, learned_toxicity(spark, folder))
    return scored.select(
        "doc_id", F.coalesce(F.pmod(id_hash(F.col("doc_id")), F.lit(5)) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
