"""Byte-pair encoding and decoding with segment trees.

A piece of text starts as one symbol a byte.  Each two neighbouring symbols that the vocabulary can
merge have a rank, and always the pair of the lowest rank is merged, the leftmost first.  The ranks
stand in the leaves of a segment tree whose nodes hold the least value below them, so the root
names the next merge, and a merge changes three leaves and the nodes above them.  That takes
logarithmic time for a merge, also in pieces of a million letters.  All pieces of about the same
length are merged together, one step of each at a time.

Vocabularies are files of the tokenizers library whose splitter drops white space and whose symbols
are bytes, with or without a suffix at the end of a word.  Normalisation and splitting follow the
file.  Words are encoded once: what a worker has encoded it remembers, up to a bound.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrays import text_slices
from contrail.llm.word_ids import WordIds
from contrail.sources.tables import read_table

#: No pair: larger than every rank and place.
NONE = np.iinfo(np.int64).max
#: Leaves of the trees that are worked on together.
LEAVES = 1 << 20


class PairRanks:
    """Rank and result of each mergeable pair of symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.symbols = max(vocabulary.values(), default=0) + 1
        keys = np.array([vocabulary[a] * self.symbols + vocabulary[b] for a, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], -1)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbols; `NONE` for those that do not merge."""
        wanted = left * self.symbols + right
        place = np.searchsorted(self.keys[:-1], wanted)
        found = self.keys[place] == wanted
        rank = np.full(len(wanted), NONE)
        rank[found] = self.order[place[found]]
        return rank


def merge_symbols(pieces: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Merge until no pair is left; `pieces` has one piece in a row and -1 after its end, as has the result.

    The number of columns must be a power of two.  Symbols keep the place of their first part, and
    places that were merged into an earlier one become -1.
    """
    rows, width = pieces.shape
    bits, symbols = width.bit_length() - 1, pieces.astype(np.int64).ravel()
    # Symbols are counted through all rows; those outside of a piece are -1.
    after = np.where(np.arange(len(symbols)) % width < width - 1, np.arange(1, len(symbols) + 1), -1)
    before = np.where(np.arange(len(symbols)) % width > 0, np.arange(-1, len(symbols) - 1), -1)
    tree = np.full((rows, 2 * width), NONE)

    def values(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank, then place, of the pairs of symbols at two places; `NONE` where one of them is missing."""
        a, b = symbols.take(left), symbols.take(right)
        rank = ranks.of(a, b)
        return np.where((rank == NONE) | (left < 0) | (right < 0) | (b < 0), NONE, (rank << bits) | (left & (width - 1)))

    held = np.flatnonzero(symbols >= 0)
    tree[:, width:].reshape(rows, width)[held >> bits, held & (width - 1)] = values(held, after[held])
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    tree = tree.ravel()
    live = np.flatnonzero(tree[1::2 * width] != NONE)
    while len(live):
        trunk = live * (2 * width)
        root = tree.take(trunk + 1)
        i = (live << bits) + (root & (width - 1))
        j, h = after.take(i), before.take(i)
        k = after.take(j)
        symbols[i] = ranks.merged.take(root >> bits)
        symbols[j] = -1
        after[i] = k
        before[k[k >= 0]] = i[k >= 0]
        # The new pair, the one that is gone, and the pair before; then all nodes above them.
        first = h < 0
        here, prior = values(i, k), values(h, i)
        trunk = np.concatenate([trunk, trunk, trunk])
        node = np.concatenate([i, j, np.where(first, i, h)]) % width + trunk + width
        tree[node] = np.concatenate([here, np.full(len(live), NONE), np.where(first, here, prior)])
        for _ in range(bits):
            node = ((node - trunk) >> 1) + trunk
            child = 2 * node - trunk
            tree[node] = np.minimum(tree.take(child), tree.take(child + 1))
        live = live[tree.take(live * (2 * width) + 1) != NONE]
    return symbols.reshape(rows, width)


class Codec:
    """Encodes texts to token ids and decodes ids to text, by one vocabulary file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, library = described["model"], Tokenizer.from_file(path)
        self.normalise = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = PairRanks(vocabulary, merges)
        #: Symbols of bytes within a word and at its end, by the character that stands for the byte.
        self.inner, self.last = np.full(512, -1), np.full(512, -1)
        for text, i in vocabulary.items():
            if len(text) == 1:
                self.inner[ord(text)] = i
            if text.endswith(suffix) and len(text) == 1 + len(suffix):
                self.last[ord(text[0])] = i
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        names = {i: text for text, i in vocabulary.items()} | {i: text for text, i in special.items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)])
        #: Encodes texts; special tokens are recognised in them, none are added.
        self.encode = WordIds(self.encode_words, special).encode

    def _pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """Pieces of all words, each byte as one character, and the word of each piece."""
        letters = [i for i, w in enumerate(words) if w.isascii() and w.isalpha()]  # their pieces are the words themselves
        pieces, owners = self.normalise(" ".join([words[i] for i in letters])).split(), [np.array(letters, np.int64)]
        others = sorted(set(range(len(words))) - set(letters))
        single = [i for i in others if words[i].split() == [words[i]]]  # the rest holds white space beyond ASCII
        joined = self.normalise(" ".join([words[i] for i in single]))
        gaps = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
        found = self.split(joined)
        pieces += [p for p, _ in found]
        owners.append(np.array([*single, -1], np.int64)[np.searchsorted(gaps, [start for _, (start, _) in found])])
        for i in sorted(set(others) - set(single)):
            rest = [p for p, _ in self.split(self.normalise(words[i]))]
            pieces += rest
            owners.append(np.full(len(rest), i))
        return pieces, np.concatenate(owners)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        pieces, owner = self._pieces(words)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(sizes)
        symbols = self.inner[codes]
        symbols[ends - 1] = self.last[codes[ends - 1]]
        ids, homes = [], []
        # Widths are powers of two; each piece goes with those of its width.
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        for width in np.unique(widths):
            group = np.flatnonzero(widths == width)
            for part in np.array_split(group, -(-len(group) * width // LEAVES)):
                places = np.arange(width)
                inside = places < sizes[part][:, None]
                block = np.full((len(part), width), -1)
                block[inside] = symbols[((ends[part] - sizes[part])[:, None] + places)[inside]]
                merged = merge_symbols(block, self.ranks)
                kept = merged >= 0
                ids.append(merged[kept])
                homes.append(np.repeat(part, kept.sum(1)))
        if not ids:
            return [b""] * len(words)
        piece = np.concatenate(homes)
        order = np.argsort(owner[piece] * (len(pieces) + 1) + piece, kind="stable")
        data = np.concatenate(ids)[order].astype("<u4").tobytes()
        bounds = 4 * np.searchsorted(owner[piece[order]], np.arange(len(words) + 1))
        return [data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of ids, as `encode` gives them: names of the tokens with a blank between; unknown ids are left out."""
        names = self.names.take(pa.array(np.minimum(ids, len(self.names) - 1)))
        known = names.is_valid().to_numpy(zero_copy_only=False) & (ids < len(self.names))
        if not known.all():
            names, ends = names.filter(pa.array(known)), np.append(0, np.cumsum(known))[ends]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names), " ")


@functools.lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file; a worker keeps it from task to task."""
    return Codec(path)


def recode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """`docs` with `token_ids`, the ids of each text as little-endian 32-bit integers, and `decoded`, their text.

    Null, empty and blank texts have no ids and decode to an empty text.  Every row is encoded by
    itself, so repeated rows are alike.  Columns of these two names are replaced, all others stay.
    Tasks hold about four megabytes of texts at a time, or one longer text.
    """
    docs = docs.drop("token_ids", "decoded")
    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).fill_null("")
            for first, end, _, _ in text_slices(texts, 4_000_000):
                rows = batch.slice(first, end - first)
                ids, ends = coder.encode(texts.slice(first, end - first))
                data = pa.Array.from_buffers(pa.binary(), len(rows), [
                    None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([*rows.columns, data, coder.decode(ids, ends)], [*rows.schema.names, "token_ids", "decoded"])

    return docs.mapInArrow(recode, schema)


def recoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = recode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return docs.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
