"""Document fingerprints by consistent weighted sampling.

The terms of a text are its five-word shingles, weighted by how often they occur.  Every term
draws a sample from gamma-distributed values that depend on the term alone (Ioffe's scheme).
The terms are dealt into as many bins as the fingerprint has components and the smallest sample
of each bin is kept (the bin-wise form of Li, Li and Larsen), so the work is one sample per
term.  Two fingerprints agree in a component with a probability equal to the generalised Jaccard
similarity of the weighted terms: sum of smaller weights over sum of larger weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import word_hashes

WORDS, BINS = 5, 64
#: No sample's logarithm is further from zero.
FARTHEST = 1000.0


def _sample(term: Column, weight: Column) -> Column:
    """Logarithm of the term's sample; equal for equal terms unless their weights fall into different steps."""
    first, second = F.xxhash64(term, F.lit(1)), F.xxhash64(term, F.lit(2))
    uniform = lambda h, bits: (F.shiftrightunsigned(h, bits).bitwiseAND(F.lit(2**21 - 1)) + 0.5) / 2.0**21
    r = -F.log(uniform(first, 0) * uniform(first, 21))  # gamma(2, 1)
    c = -F.log(uniform(second, 0) * uniform(second, 21))  # gamma(2, 1)
    beta = F.shiftrightunsigned(first, 42) / 2.0**22
    # Most terms occur once; the logarithm of their weight is zero.
    steps = F.when(weight == 1, F.lit(0.0)).otherwise(F.floor(F.log(weight) / r + beta))
    return F.log(c) - r * (steps - beta + 1)


def fingerprint_texts(rows: DataFrame, text_col: str = "text", out: str = "samples") -> DataFrame:
    """`rows` with their fingerprints in `out`, an array of 64 integers.

    Words are split at white space and compared in lower case.  A text of fewer than five words is
    one term; a text without words (null, empty, blank) has an empty array.  Bins without a term
    take the value of the next bin that has one.  All steps work within a row, so nothing is
    shuffled and repeated rows stay; a column named `out` is replaced.
    """
    kept = [F.col(c) for c in rows.columns if c != out]
    step = lambda df, **made: df.select(*kept, *[value.alias(name) for name, value in made.items()])
    places = lambda n: F.sequence(F.lit(0), n - 1)
    hashed = step(rows.drop(out) if text_col != out else rows, _h=word_hashes(F.col(text_col)))
    terms = step(hashed, _t=F.when(F.size("_h") > 0, F.sort_array(F.transform(
        places(F.greatest(F.size("_h") - WORDS + 1, F.lit(1))),
        lambda i: F.xxhash64(*[F.get("_h", i + k) for k in range(WORDS)])))))
    # The last of equal terms, and how many come before the next one, which is the weight.
    ends = step(terms, _t=F.col("_t"), _e=F.filter(
        places(F.size("_t")), lambda i: ~F.get("_t", i).eqNullSafe(F.get("_t", i + 1))))
    # Bin, then sample: as one number, the smallest samples of all bins are found by sorting.
    drawn = step(ends, _s=F.sort_array(F.transform("_e", lambda end, k: F.shiftleft(F.pmod(F.get("_t", end), F.lit(BINS)), 56).bitwiseOR(
        F.floor((_sample(F.get("_t", end), end - F.coalesce(F.get("_e", k - 1), F.lit(-1))) + FARTHEST) * 2.0**45)))))
    firsts = step(drawn, _b=F.transform(
        F.filter("_s", lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get("_s", i - 1), 56))),
        lambda x: F.struct(F.shiftright(x, 56).cast("int").alias("bin"), F.hash(x).alias("value"))))
    # A bin's value also fills the empty bins before it; the first one's the empty bins after the last.
    filled = F.flatten(F.transform("_b", lambda b, i: F.array_repeat(
        b["value"], F.when(i > 0, b["bin"] - F.get("_b", i - 1)["bin"]).otherwise(b["bin"] + 1))))
    rest = F.array_repeat(F.get("_b", F.lit(0))["value"], BINS - 1 - F.get("_b", F.size("_b") - 1)["bin"])
    return step(firsts, **{out: F.when(F.size("_b") > 0, F.concat(filled, rest)).otherwise(F.array().cast("array<int>"))})


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components of two fingerprints; 1 for two empty ones, 0 for an empty and another."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x.eqNullSafe(y), 1).otherwise(0)), F.lit(0), lambda x, y: x + y)
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(same / F.greatest(F.size(a), F.size(b)).cast("double"))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits a component."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(2**32 - 1))), 8, "0")), "")
