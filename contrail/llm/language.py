"""Language of texts by cross-parsing against labelled text.

For every language a suffix automaton of sample text accepts exactly the sample's substrings.
A text is cut greedily into the longest phrases that occur in the sample (Ziv and Merhav's
cross-parsing).  The fewer phrases, weighted by the bits that point into the sample, the closer
the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrays import code_points, letter_table, letters, text_slices
from contrail.sources.tables import read_table

#: Sample for each language: texts, letters taken from one text, letters in all.
SAMPLE_TEXTS, TEXT_LETTERS, SAMPLE_LETTERS = 150, 600, 40_000
#: Texts are parsed side by side in pieces of this many letters.
PIECE = 256
#: Transitions by the most frequent letters stand in a table with this many columns, all others in a sorted list.
COLUMNS = 64
UNKNOWN = "und"


def _normal(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Lower-case letters with a single 0 for whatever lies between words."""
    low = letters(codes, table)
    keep = low > 0
    keep[1:] |= low[:-1] > 0
    return low[keep]


class Automaton(NamedTuple):
    """Transitions of a suffix automaton; its size depends on the sample and not on the alphabet."""

    table: np.ndarray  #: by state and symbol, for symbols under COLUMNS - 1; -1 where there is none
    keys: np.ndarray  #: of all other transitions, in order, with a last one that no transition has
    targets: np.ndarray
    start: np.ndarray  #: by symbol, the state after it alone

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The next states, or -1 where a state has no transition by the symbol."""
        to = self.table.ravel()[state * COLUMNS + np.minimum(symbol, COLUMNS - 1)]
        rare = np.flatnonzero(symbol >= COLUMNS - 1)
        if len(rare):
            key = transition_key(state[rare], symbol[rare])
            at = np.searchsorted(self.keys, key)
            to[rare] = np.where(self.keys[at] == key, self.targets[at], -1)
        return to


def transition_key(state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return state.astype(np.int64) << 21 | symbol.astype(np.int64)


def automaton(sample: np.ndarray, symbols: int) -> Automaton:
    """The suffix automaton of a sequence of symbols, which are numbers under `symbols`."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at != -1:
            to = moves[at][symbol]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at != -1 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    state = np.repeat(np.arange(len(moves)), [len(row) for row in moves])
    symbol, to = (np.array([x for row in moves for x in part(row)], np.int64) for part in (dict.keys, dict.values))
    table = np.full((len(moves), COLUMNS), -1, np.int32)
    often = symbol < COLUMNS - 1
    table[state[often], symbol[often]] = to[often]
    keys = transition_key(state[~often], symbol[~often])
    order = np.argsort(keys)
    start = np.zeros(symbols, np.int32)
    start[symbol[state == 0]] = to[state == 0]
    return Automaton(table, np.append(keys[order], np.iinfo(np.int64).max), np.append(to[~often][order], -1).astype(np.int32), start)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict:
    """Automata for all languages of `labelled`, from at most 150 texts and 40,000 letters for each.

    Texts are picked by hash, copies within a language once.  Rows with a null text or language are ignored.
    """
    texts = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.substring(text_col, 1, 4 * TEXT_LETTERS).alias("text"), F.xxhash64(text_col).alias("h"))
    # Hashes are picked first, so that only the texts of the sample are shuffled.
    first = Window.partitionBy("lang").orderBy("h")
    picked = texts.select("lang", "h").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_TEXTS)
    rows = texts.join(picked, ["lang", "h"]).groupBy("lang", "n").agg(F.min("text").alias("text")).orderBy("lang", "n").collect()
    table = letter_table()
    samples: dict[str, list[np.ndarray]] = {}
    for row in rows:
        codes = np.frombuffer(row["text"].encode("utf-32-le", "replace"), np.uint32)
        if (normal := _normal(codes, table)[:TEXT_LETTERS]).any():
            samples.setdefault(row["lang"], []).append(np.append(normal, 0))
    joined = {lang: np.concatenate(parts)[:SAMPLE_LETTERS] for lang, parts in samples.items()}
    alphabet, uses = np.unique(np.concatenate([np.zeros(1, np.uint32), *joined.values()]), return_counts=True)
    alphabet = alphabet[np.argsort(-uses, kind="stable")]
    symbol = np.full(0x110000, len(alphabet), np.min_scalar_type(len(alphabet)))  # the last one is in no sample
    symbol[alphabet] = np.arange(len(alphabet))
    return {
        "symbol": symbol, "languages": list(joined),
        "moves": [automaton(symbol[text], len(alphabet) + 1) for text in joined.values()],
        "bits": [float(np.log2(len(text) + 1)) for text in joined.values()],
    }


def count_phrases(moves: Automaton, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Phrases in each row of `pieces` (symbols, longest row first), all parsed in step."""
    state, phrases = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
    alive = len(pieces)
    for i in range(pieces.shape[1]):
        while alive and lengths[alive - 1] <= i:
            alive = int(np.searchsorted(-lengths, -i, side="left"))
        if not alive:
            break
        symbols = pieces[:alive, i]
        to = moves.follow(state[:alive], symbols)
        ended = to < 0
        phrases[:alive] += ended
        state[:alive] = np.where(ended, moves.start[symbols], to)
    return phrases


def identify(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `lang_score` for every row.

    The score is the second-best language's cost over the sum of the two best costs: 0.5 for a tie,
    near 1 for a clear case, 1 if only one language was learned.  Ties go to the first language by
    name.  Null texts and texts without letters are `und` with score 0, as is every text if no
    language was learned.  Input columns with the names of the two new ones are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample of each language
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, table = shared.value, letter_table()
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            for start, end, data, offsets in text_slices(batch.column(text_col)):
                codes, ends = code_points(data, offsets)
                low = letters(codes, table)
                keep = low > 0
                known = np.concatenate([[0], np.cumsum(keep)])[ends]
                has_letters = np.diff(known) > 0
                keep[1:] |= low[:-1] > 0
                kept = np.concatenate([[0], np.cumsum(keep)])[ends]
                flat = m["symbol"][low[keep]]
                sizes = np.diff(kept)
                parts = -(-sizes // PIECE)
                owner = np.repeat(np.arange(end - start), parts)
                if not len(owner) or not m["languages"]:
                    continue
                begin = kept[owner] + (np.arange(len(owner)) - (np.cumsum(parts) - parts)[owner]) * PIECE
                lengths = np.minimum(begin + PIECE, kept[owner + 1]) - begin
                order = np.argsort(-lengths, kind="stable")
                begin, lengths, owner = begin[order], lengths[order], owner[order]
                grid = np.minimum(begin[:, None] + np.arange(PIECE), len(flat) - 1)
                pieces = np.asfortranarray(flat[grid])
                cost = np.stack([bits * np.bincount(owner, count_phrases(moves, pieces, lengths), end - start)
                                 for moves, bits in zip(m["moves"], m["bits"], strict=True)])
                best = cost.argmin(0)
                ranked = np.sort(cost, 0)
                rest = ranked[1] if len(cost) > 1 else np.full(end - start, np.inf)
                score = np.where(np.isinf(rest), 1.0, rest / np.maximum(np.where(np.isinf(rest), 0, rest) + ranked[0], 1e-9))
                names[start:end] = np.where(has_letters, np.array(m["languages"], object)[best], UNKNOWN)
                scores[start:end] = np.where(has_letters, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and score of every document, learned from the two thirds that are not held out."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
