"""Token ids of documents in word-aligned binary files (Simple-8b).

Ids are packed into 64-bit words.  The low four bits of a word are its selector, which says how
many ids of what width follow in the other 60 bits: many small ones or few large ones.  An id of
over 60 bits takes a word with the escape selector, and its top four bits go to a side list.  Ids
come in blocks of 128 that start on a word of their own; the offsets of the blocks let a reader
decode any of them, or all at once, with whole-array operations.

A file set is a Parquet folder whose rows are chunks of successive documents: `shard` and `chunk`
(their order), `first` (ids before the chunk within its shard), `doc_ids`, `lengths` (ids of each
document), and `payload`: three little-endian 32-bit counts (ids, words, escapes), the 32-bit
offsets of the blocks, the words, and the escaped top bits, a byte each.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.arrays import text_slices
from contrail.llm.word_ids import WordIds
from contrail.session import new_work_dir, short_batches
from contrail.sources.tables import read_table

BLOCK = 128
#: Ids in a word and bits of each, for the selectors 1 to 14; 15 is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 15


def pack(ids: np.ndarray) -> bytes:
    """Unsigned 64-bit ids as a payload; `unpack` gives them back."""
    ids = np.asarray(ids, np.uint64)
    blocks = -(-len(ids) // BLOCK)
    # Every block is followed by room for the longest word.
    room = BLOCK + 60
    padded = np.zeros((blocks, room), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:len(ids)] = ids
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    padded = padded.ravel()
    end = np.arange(blocks) * room + BLOCK
    end[-1:] -= blocks * BLOCK - len(ids)

    # For every place, the selector that takes the most ids from there on.
    selector = np.full(len(padded), ESCAPE, np.int8)
    widest = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)  # bits of the widest of `count` ids
    bits = np.append(widest, np.zeros(60, np.uint8))
    taken = {int(COUNTS[s]): s for s in range(1, ESCAPE)}
    for count in range(1, int(COUNTS.max()) + 1):
        if count > 1:
            np.maximum(widest, bits[count - 1:count - 1 + len(widest)], out=widest)
        if count in taken:
            np.copyto(selector, np.int8(taken[count]), where=widest <= WIDTHS[taken[count]])
    # All blocks advance word by word together.
    starts, at = np.zeros(len(padded), bool), np.arange(blocks) * room
    while len(at):
        starts[at] = True
        at = at + COUNTS[selector[at]]
        inside = at < end
        at, end = at[inside], end[inside]
    place = np.flatnonzero(starts)
    chosen = selector[place].astype(np.int64)
    words = chosen.astype(np.uint64)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        first, packed = place[rows], words[rows]
        for i in range(COUNTS[s]):
            packed |= padded.take(first + i) << np.uint64(4 + i * WIDTHS[s])
        words[rows] = packed
    escapes = (padded[place] >> np.uint64(60))[chosen == ESCAPE].astype(np.uint8)
    offsets = np.searchsorted(place, np.arange(blocks) * room).astype("<u4")
    head = np.array([len(ids), len(words), len(escapes)], "<u4")
    return head.tobytes() + offsets.tobytes() + words.astype("<u8").tobytes() + escapes.tobytes()


def unpack(payload: bytes) -> np.ndarray:
    """The ids of a payload, all words decoded together."""
    n, n_words, n_escapes = (int(x) for x in np.frombuffer(payload, "<u4", 3))
    blocks = -(-n // BLOCK)
    offsets = np.frombuffer(payload, "<u4", blocks, 12).astype(np.int64)
    words = np.frombuffer(payload, "<u8", n_words, 12 + 4 * blocks)
    escapes = np.frombuffer(payload, np.uint8, n_escapes, 12 + 4 * blocks + 8 * n_words)
    selector = (words & np.uint64(15)).astype(np.int64)
    held = COUNTS[selector]
    before = np.cumsum(held) - held
    block = np.repeat(np.arange(blocks), np.diff(np.append(offsets, n_words)))
    place = before - before[offsets][block] + block * BLOCK if n else before
    out = np.zeros(n + 60, np.uint64)
    for s in np.unique(selector)[::-1]:  # a block's last word may have unused room, which later blocks overwrite
        rows = np.flatnonzero(selector == s)
        end = np.minimum((block[rows] + 1) * BLOCK, n)
        for i in range(COUNTS[s]):
            inside = place[rows] + i < end
            value = (words[rows] >> np.uint64(4 + i * WIDTHS[s])) & np.uint64((1 << int(WIDTHS[s])) - 1)
            out[place[rows][inside] + i] = value[inside]
    if n_escapes:
        out[place[selector == ESCAPE]] |= escapes.astype(np.uint64) << np.uint64(60)
    return out[:n]


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordIds:
    """The tokenizer of a file, as an encoder that remembers words; a worker keeps it from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode_words(words: list[str]) -> list[bytes]:
        # Words of plain letters are one piece each, so that many can be given as one text, which is faster.
        found, plain = [b""] * len(words), [w.isascii() and w.isalpha() for w in words]
        for as_text in (True, False):
            group = [i for i, is_plain in enumerate(plain) if is_plain == as_text]
            for start in range(0, len(group), 5000):
                part = [words[i] for i in group[start:start + 5000]]
                done = tokenizer.encode(" ".join(part) if as_text else part, is_pretokenized=not as_text, add_special_tokens=False)
                data = np.array(done.ids, "<u4").tobytes()
                ends = (4 * np.searchsorted(np.array(done.word_ids, np.int64), np.arange(len(part) + 1))).tolist()
                for i, a, b in zip(group[start:start + 5000], ends[:-1], ends[1:], strict=True):
                    found[i] = data[a:b]
        return found

    return WordIds(encode_words, {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()})


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append `end_id`, and write a new file set to `path` in ascending order of ids.

    Null ids come first; rows with the same id are ordered by a hash of their text.  A null or empty
    text has the end id alone.  An empty table gives a file set without chunks.  Other columns are
    ignored.  Tasks stream their texts and encode about two megabytes of them at a time.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, chunk, first = word_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for start, end, _, _ in text_slices(texts, 2_000_000):
                ids, ends = encoder.encode(texts.slice(start, end - start))
                lengths = np.diff(ends)
                closed = np.full(len(ids) + len(lengths), end_id, np.uint32)
                closed[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                    "first": pa.array([first], pa.int64()),
                    "doc_ids": pa.array([batch.column(0).slice(start, end - start).to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([(lengths + 1).tolist()], pa.list_(pa.int32())),
                    "payload": pa.array([pack(closed)], pa.binary())})
                chunk, first = chunk + 1, first + len(closed)

    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chunks = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        encode, "shard int, chunk int, first long, doc_ids array<long>, lengths array<int>, payload binary")
    with short_batches(docs.sparkSession):
        chunks.write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: doc_id, start (ids before it), n_tokens, and ids_crc32 over its ids."""
    chunks = spark.read.parquet(path)
    starts = f"{new_work_dir(spark, 'token-starts')}/shards"  # one row per writing task
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda x, y: x + y)
    chunks.groupBy("shard").agg(F.sum(size).alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")).write.parquet(starts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                data, lengths = unpack(row["payload"]).astype("<u4").tobytes(), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["begin"] + ends - lengths, pa.int64()),
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends, lengths, strict=True)], pa.int64())})

    return chunks.join(spark.read.parquet(starts), "shard").select(
        (F.col("first") + F.col("before")).alias("begin"), "doc_ids", "lengths", "payload",
    ).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write `docs` to new token files in the shared work folder and read back a digest of each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = f"{new_work_dir(docs.sparkSession, 'tokens')}/files"
    write_token_files(docs, path, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return read_token_files(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token digest of all documents."""
    return token_digest(read_table(spark, folder, "documents").select("doc_id", "text"))
