"""Stretches of text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words in which each word equals the one `period` places before it, for the
smallest such period, and which no neighbouring word extends.  Words are read in order; a word
whose earlier occurrence lies `lag` places back makes the match on the diagonal of that lag one word
longer, and when the next word does not continue a diagonal that is long enough, its run is
complete.

Only some earlier occurrences matter.  For lags from n to 2n - 1 it is enough to look at windows of
2n words, and there at the nearest earlier occurrence of the window that ends at the word: were a
nearer one part of the same run, the run would have a smaller period.  So each word has one lag for
each doubling of n, however often it occurs, and windows that do not recur are left out from
then on.  The work grows like n log n, also in a text that says one word a million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrays import split_words, text_slices

#: A run has this many words and this many periods at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUNS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType(), False), T.StructField("length", T.LongType(), False),
    T.StructField("period", T.LongType(), False)]), False)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by first word and period.

    `words` has a number for each word of all texts, `bounds` the words before each text and after
    the last.  Runs do not cross from one text into the next.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rank, at = words.astype(np.int64), np.arange(len(words))  # of the windows that recur, by their last word
    starts, lengths, periods = [], [], []
    lag, longest = 1, int(np.diff(bounds).max(initial=0))
    while len(at) and lag * LEAST_PERIODS <= longest:
        # A window of 2 * lag words is two of half the length.
        at = at[at >= lag]
        at = at[(text[at - lag] == text[at]) & (rank[at - lag] >= 0)]
        key = (rank[at - lag] << 32) | rank[at]
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        new = np.diff(key, prepend=-1) != 0
        again = ~new & (np.diff(text[at], prepend=-1) == 0)
        distance = np.diff(at, prepend=0)
        recurs = again.copy()
        recurs[:-1] |= again[1:]
        rank = np.full(len(words), -1)
        rank[at[recurs]] = np.cumsum(new)[recurs]

        active = again & (distance >= lag) & (distance < 2 * lag)
        end, period = at[active], distance[active]
        order = np.argsort(end)
        end, period = end[order], period[order]
        opens = (np.diff(end, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0) | (np.diff(text[end], prepend=-1) != 0)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(end))[:len(first)] - 1
        start = end[first] - 2 * lag + 1 - period[first]
        length = end[last] - start + 1
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period[first])
        starts.append(start[enough]), lengths.append(length[enough]), periods.append(period[first][enough])
        at = np.sort(at[recurs])
        lag *= 2
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = map(np.concatenate, (starts, lengths, periods))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with `runs`, the runs of each text, and `collapsed`, its words without repetitions, joined by blanks.

    Words are split at ASCII white space and compared exactly.  A word is a repetition if a run
    holds it after that run's first period.  Null, empty and blank texts have no runs and collapse to
    an empty text.  Every row is treated by itself; columns of these two names are replaced.  Tasks
    hold about four megabytes of texts at a time, or one longer text.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(batch.schema.get_field_index(text_col)), 4_000_000):
                rows = batch.slice(first, end - first)
                words, bounds = split_words(data, offsets)
                start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), bounds)
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, start + period, 1)
                np.add.at(steps, start + length, -1)
                kept = np.cumsum(steps)[:-1] == 0
                kept_bounds = np.append(0, np.cumsum(kept))[bounds]
                collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept))), " ")
                run_bounds = np.searchsorted(start, bounds)
                begins = start - np.repeat(bounds[:-1], np.diff(run_bounds))
                runs = pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(x, pa.int64()) for x in (begins, length, period)], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([*rows.columns, runs, collapsed], [*rows.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(collapse, schema)


def most_repeated(runs: Column) -> Column:
    """The run with the greatest length in periods, the first of equals; null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digest(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, its most repeated run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most_repeated(F.col("runs")).alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
