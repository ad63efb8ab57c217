"""Joining documents whose sets of word n-grams overlap, by prefix filtering.

Two sets with a Jaccard similarity of at least t share an n-gram among the first few of each, in
any fixed order (Chaudhuri, Ganti and Kaushik); with rare n-grams first, few others do.  So only
these prefixes are joined.  Lengths, the places of the shared n-gram, and a lower bound of the
differing n-grams (from parity bitmaps) discard most pairs.  Longer bitmaps, which grow with the
sets, discard nearly all other pairs that are no links, so few sets are made and compared.

What is wanted are the groups that links connect.  Equal sets are one node.  In a large group of
near copies each node is first compared with a few others that share its n-gram; only pairs that
are still unconnected are then joined.  No cap applies: each link between different sets either is
found or joins nodes that are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.arrays import text_slices
from contrail.session import new_work_dir, short_batches
from contrail.sources.tables import read_table

#: Counters that n-gram frequencies are kept in; only their order of magnitude is used, to put rare ones first.
COUNTERS, PARTS = 1 << 20, 16
#: Bits of the filter that says which sets are needed, whatever the number of documents.
FILTER_WORDS = 1 << 17
BITMAP, PIVOTS, EARLIER = 4, 24, 3
#: Bytes of text that a task makes n-grams of at a time; its arrays take some eighty times as much.
SLICE = 600_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * ODD)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    out = []
    for base in (int(ODD), pow(int(ODD), -1, 1 << 64)):
        x = np.full(n, base, np.uint64)
        x[:1] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int, frequency: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of texts and the text of each, rare ones first within a text.

    A text of fewer words than `words` has all of them as its only n-gram, one without words none.
    """
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    word = _mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))

    counts = np.diff(np.searchsorted(begin, offsets))
    grams = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), grams)
    start = (np.cumsum(counts) - counts)[owner] + np.arange(len(owner)) - (np.cumsum(grams) - grams)[owner]
    size = np.minimum(counts[owner], words)
    total = size.astype(np.uint64)
    padded = np.append(word, np.zeros(words, np.uint64))
    for i in range(words):
        total = np.where(i < size, total * ODD + padded[start + i], total)
    total = _mix(total)
    if frequency is None:
        order = np.lexsort((total, owner))
    else:
        rank = (frequency[(total & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (total >> np.uint64(8))
        order = np.lexsort((rank, owner))
    total, owner = total[order], owner[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[new], owner[new]


def _keys(grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each set."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = []
    for salt in (ODD, np.uint64(0xD6E8FEB86659FD93)):
        np.cumsum(_mix(grams ^ salt), out=sums[1:])
        out.append(_mix(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
    return out[0], out[1]


def _bitmaps(grams: np.ndarray, owner: np.ndarray, words: np.ndarray) -> pa.Array:
    """Whether an odd number of a set's n-grams falls on each bit, as lists of `words` integers (powers of two)."""
    starts = np.cumsum(words) - words
    bit = (grams >> np.uint64(32)).astype(np.int64) & (words[owner] * 64 - 1)
    odd = np.bincount(starts[owner] * 64 + bit, minlength=int(words.sum()) * 64) & 1
    return _lists(np.packbits(odd.astype(np.uint8)).view(np.int64), words)


def _batch(columns: dict[str, tuple[np.ndarray | list | None, pa.DataType]], n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [values if isinstance(values, pa.Array) else pa.nulls(n, kind) if values is None else pa.array(values, kind)
         for values, kind in columns.values()], list(columns))


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """64-bit integers as an array of lists of the given sizes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Shared n-grams that sets of these sizes need to be linked."""
    return F.ceil((a + b) * percent / (100 + percent))


def _differing(x: Column, y: Column) -> Column:
    """At least so many n-grams are in one of two sets only, by their bitmaps; a bitmap twice as long is folded."""
    def folded(a: Column, b: Column) -> Column:
        halves = F.slice(a, F.lit(1), F.size(b)), F.slice(a, F.size(b) + 1, F.size(b))
        return F.when(F.size(a) == 2 * F.size(b), F.zip_with(*halves, lambda i, j: i.bitwiseXOR(j))).otherwise(a)

    bits = F.zip_with(folded(x, y), folded(y, x), lambda i, j: F.bit_count(i.bitwiseXOR(j)))
    fits = F.greatest(F.size(x), F.size(y)) <= 2 * F.least(F.size(x), F.size(y))
    return F.when(fits, F.aggregate(bits, F.lit(0), lambda total, i: total + i)).otherwise(0)


def components(links: DataFrame, store) -> DataFrame:
    """Per linked node the smallest node it is connected with: `key`, `root`.

    Every step takes the smallest root among the neighbours and then that root's own root, and is
    stored before the next one.
    """
    both = store(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "both")
    roots = store(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("key").alias("b"), "root"), "b").groupBy(F.col("a").alias("key")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "key").select("key", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jumped = store(lower.join(roots.select(F.col("key").alias("root"), F.col("root").alias("top")), "root").select(
            "key", "old", F.least("root", "top").alias("root")), "roots")
        roots = jumped.select("key", "root")
        if jumped.where("old != root").isEmpty():
            return roots


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: `id_col`, `n_shingles` and `component_id`.

    Documents are linked when their distinct `words`-word n-grams have a Jaccard similarity of at
    least `percent` per cent; `component_id` is the smallest id that links lead to, the row's own
    included.  Words are split at white space and A-Z equals a-z.  Null and empty texts have no
    n-grams and are linked with nothing.  Rows with the same id stay apart but share what the id
    means; a row with a null id is linked as others are, and keeps a null component if no linked row
    has an id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    work, made = new_work_dir(spark, "ngram-join"), [0]

    def store(df: DataFrame, name: str) -> DataFrame:
        made[0] += 1
        with short_batches(spark):
            df.write.parquet(path := f"{work}/{made[0]}-{name}")
        return spark.read.schema(df.schema).parquet(path)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"id": pa.int64(), "mark": pa.int64(), "n": pa.int32(), "key": pa.int64(), "check": pa.int64(),
                 "bits": pa.list_(pa.int64()), "wide": pa.list_(pa.int64()), "part": pa.int32(), "counts": pa.binary()}
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1), SLICE):
                grams, owner = ngram_sets(data, offsets, words)
                np.add.at(counts, (grams & np.uint64(COUNTERS - 1)).astype(np.int64), np.uint32(1))
                sizes = np.bincount(owner, minlength=end - start)
                key, check = _keys(grams, sizes)
                wide = BITMAP << np.ceil(np.log2(np.maximum(sizes * 4 / (BITMAP * 64), 1))).astype(np.int64)
                values = {"id": batch.column(0).slice(start, end - start), "mark": batch.column(2).slice(start, end - start),
                          "n": sizes, "key": key, "check": check, "bits": _bitmaps(grams, owner, np.full(end - start, BITMAP)),
                          "wide": _bitmaps(grams, owner, wide), "part": None, "counts": None}
                yield _batch({k: (values[k], kinds[k]) for k in kinds}, end - start)
        if counts.any():
            values = dict.fromkeys(kinds) | {"part": np.arange(PARTS), "counts": [x.tobytes() for x in np.split(counts, PARTS)]}
            yield _batch({k: (values[k], kinds[k]) for k in kinds}, PARTS)

    described = store(texts.mapInArrow(describe, 
        "id long, mark long, n int, key long, check long, bits array<long>, wide array<long>, part int, counts binary"), "described")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.float64)
        for part, total in sums.items():
            yield _batch({"part": ([part], pa.int32()), "counts": ([np.log2(total + 1).astype(np.uint8).tobytes()], pa.binary())}, 1)

    parts = described.where("part IS NOT NULL").select("part", "counts").repartition(PARTS, "part").mapInArrow(add, "part int, counts binary")
    frequency = np.zeros(COUNTERS, np.uint8)
    for part, data in parts.collect():  # 1 MB, whatever the input
        frequency[part * (COUNTERS // PARTS):][:COUNTERS // PARTS] = np.frombuffer(data, np.uint8)
    order = spark.sparkContext.broadcast(frequency)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1), SLICE):
                grams, owner = ngram_sets(data, offsets, words, order.value)
                sizes = np.bincount(owner, minlength=end - start)
                key, _ = _keys(grams, sizes)
                fresh = np.array([k not in seen and not seen.add(k) for k in key.tolist()])
                place = np.arange(len(grams)) - (np.cumsum(sizes) - sizes)[owner]
                used = fresh[owner] & (place <= sizes[owner] - -(-sizes[owner] * percent // 100))
                if len(seen) > 1_000_000:
                    seen.clear()  # it only spares repeated rows
                yield _batch({"gram": (grams[used].view(np.int64), pa.int64()), "key": (key[owner[used]], pa.int64()),
                              "place": (place[used], pa.int32())}, int(used.sum()))

    prefix = store(texts.mapInArrow(prefixes, "gram long, key long, place int"), "prefixes")
    common = prefix.groupBy("gram").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("gram")
    shared = store(prefix.join(common, "gram").distinct(), "shared")

    info = store(described.where("n > 0").groupBy("key").agg(F.first(F.struct("n", "bits", "wide", "mark")).alias("x")).select("key", "x.*"), "info")

    # Every shared n-gram of a document, with the shared ones before it: a pair is looked at where it first meets.
    listed = shared.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "gram"))).alias("all")).join(
        info.select("key", "n", "bits"), "key")
    nodes = store(listed.select("key", "n", "bits", "all", F.posexplode("all").alias("i", "x")).select(
        "x.gram", F.struct("key", "n", "bits", "x.place", F.slice(F.col("all.gram"), F.lit(1), F.least("i", F.lit(EARLIER))).alias("earlier")).alias("node")), "nodes")

    def may_link(a: Column, b: Column) -> Column:
        least = _least_overlap(a["n"], b["n"], percent)
        differing = sum((F.bit_count(a["bits"][i].bitwiseXOR(b["bits"][i])) for i in range(BITMAP)), F.lit(0))
        return ((F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent)
                & (F.least(a["n"] - a["place"], b["n"] - b["place"]) >= least)
                & (a["n"] + b["n"] - differing >= 2 * least))

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs that are links.  Their sets are made from the texts again, so no others are ever stored."""
        side = [info.select(F.col("key").alias(x), F.struct("n", "wide", "mark").alias(f"of_{x}")) for x in "ab"]
        x, y = F.col("of_a"), F.col("of_b")
        pairs = store(pairs.distinct().join(side[0], "a").join(side[1], "b").where(
            x["n"] + y["n"] - _differing(x["wide"], y["wide"]) >= 2 * _least_overlap(x["n"], y["n"], percent)).select(
            "a", "b", F.array(x["mark"], y["mark"]).alias("marks")), "pairs")
        slot = F.pmod(F.shiftright("mark", 6), F.lit(FILTER_WORDS))
        bits = pairs.select(F.explode("marks").alias("mark")).groupBy(slot.alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits"))
        marks = np.zeros(FILTER_WORDS, np.int64)
        for at, word in bits.collect():  # at most 131,072 rows; the filter may let a few more sets through
            marks[at] = word
        needed = spark.sparkContext.broadcast(marks)

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mark = batch.column(2).to_numpy()
                batch = batch.filter(pa.array((needed.value[(mark >> 6) % FILTER_WORDS] >> (mark & 63)) & 1 == 1))
                for start, end, data, offsets in text_slices(batch.column(1), SLICE):
                    grams, owner = ngram_sets(data, offsets, words)
                    sizes = np.bincount(owner, minlength=end - start)
                    key, _ = _keys(grams, sizes)
                    wanted = sizes > 0
                    wanted[np.setdiff1d(np.arange(len(key)), np.unique(key, return_index=True)[1])] = False
                    if wanted.any():
                        yield _batch({"key": (key[wanted], pa.int64()), "grams": (_lists(grams[wanted[owner]], sizes[wanted]), None)}, int(wanted.sum()))

        found = store(texts.mapInArrow(sets, "key long, grams array<long>").dropDuplicates(["key"]), "sets")
        both = pairs.join(found.select(F.col("key").alias("a"), F.col("grams").alias("grams_a")), "a").join(
            found.select(F.col("key").alias("b"), F.col("grams").alias("grams_b")), "b")
        return both.where(F.size(F.array_intersect("grams_a", "grams_b")) >= _least_overlap(
            F.size("grams_a"), F.size("grams_b"), percent)).select("a", "b")

    a, b = F.col("node"), F.col("other")
    pair = [F.least(a["key"], b["key"]).alias("a"), F.greatest(a["key"], b["key"]).alias("b")]
    bucket = F.pmod(F.shiftright(a["key"], 8), F.lit(PIVOTS))
    pivots = nodes.groupBy("gram", bucket.alias("bucket")).agg(F.max("node").alias("other")).drop("bucket")
    links = store(verify(nodes.join(pivots, "gram").where((a["key"] != b["key"]) & may_link(a, b)).select(*pair)), "links")
    roots = components(links, store)

    # Groups in which two or more nodes are no pivots have pairs that were not compared.  There, nodes
    # outside the largest part are joined with all that they are not connected to.
    partly = nodes.groupBy("gram").agg((F.count(F.lit(1)) - F.size(F.collect_set(bucket))).alias("others")).where("others > 1").select("gram")
    placed = store(nodes.join(partly, "gram").join(roots.withColumnRenamed("key", "_key"), a["key"] == F.col("_key"), "left").select(
        "gram", "node", F.coalesce("root", a["key"]).alias("root")), "placed")
    largest = placed.groupBy("gram", "root").count().groupBy("gram").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    minor = placed.join(largest.select("gram", "main"), "gram").where("root != main")
    other = placed.select("gram", F.col("node").alias("other"), F.col("root").alias("other_root"))
    rest = minor.join(other, "gram").where(
        (F.col("root") != F.col("other_root")) & ((F.col("other_root") == F.col("main")) | (a["key"] < b["key"])) & may_link(a, b)
        & ~F.arrays_overlap(a["earlier"], b["earlier"]))
    more = store(verify(rest.select(*pair)), "links")
    roots = components(links.unionByName(more), store)

    members = described.where("part IS NULL").select("id", "n", "key", "check").join(roots, "key", "left").select(
        "id", "n", F.coalesce("root", "key").alias("root"), F.when(F.col("root").isNull(), F.col("check")).otherwise(0).alias("check"))
    smallest = members.where("n > 0").groupBy("root", "check").agg(F.min("id").alias("component_id"))
    return members.join(smallest, ["root", "check"], "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 85 per cent of their four-word shingles."""
    return link_documents(read_table(spark, folder, "documents"), words=4, percent=85)
