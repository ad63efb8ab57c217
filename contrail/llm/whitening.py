"""Whitening of embeddings by spectral divide and conquer.

Whitened vectors have the mean zero, the variance one in every component and no correlation between
components, so distances no longer follow the few directions in which all embeddings vary.

The covariance of the different vectors is summed up where they are stored.  Its eigenvectors
come from polar decompositions: the polar factor of a symmetric matrix minus a shift is the sign of
that matrix, which gives the projector on all eigenvectors with eigenvalues over the shift.  It
splits the space in two, and each part is split again until single components are left.  Polar
factors are computed by dynamically weighted Halley steps (QDWH), which use QR decompositions only
and need about six steps, whatever the matrix.  Matrix and components are as small as the number of
dimensions squared; the components go to every task, which whitens its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import new_work_dir
from contrail.sources.tables import read_table

#: Steps of an entry's unit, and the largest number of steps; entries beyond it count as that.
STEPS, FARTHEST = 64, 2**50
#: Sums that reach the driver at most, each as large as the covariance.
SUMS = 16
#: Components whose variance is smaller than this share of the largest are rounding errors.
FLAT = 1e-12


def polar_sign(a: np.ndarray) -> np.ndarray:
    """The polar factor of a symmetric matrix without an eigenvalue of zero: the same eigenvectors, eigenvalues 1 and -1."""
    d = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = min(1.0, max(1e-15, 1 / np.linalg.norm(np.linalg.inv(x))))  # no singular value of x is smaller
    except np.linalg.LinAlgError:
        low = 1e-15
    for _ in range(12):
        h = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + h) + 0.5 * np.sqrt(8 - 4 * h + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + h)))
        wb = (wa - 1)**2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(d)]))
        before, x = x, wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:d] @ q[d:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        if np.linalg.norm(x - before) < 1e-10:
            break
    return x


def split_space(a: np.ndarray, size: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces of a symmetric matrix, larger eigenvalues first; None if all are equal.

    `size` is the norm of the whole matrix, against which entries count as zero.
    """
    d = len(a)
    if np.linalg.norm(a - np.eye(d) * np.trace(a) / d) <= 1e-15 * d * size:
        return None
    # A shift between two eigenvalues is wanted: first the mean of the eigenvalues, then points around it.
    spread = np.linalg.norm(a - np.eye(d) * np.trace(a) / d) / np.sqrt(d)
    best = None
    for part in (0.0, 0.1, -0.1, 0.3, -0.3, 0.5, -0.5):
        project = (polar_sign(a - np.eye(d) * (np.trace(a) / d + part * spread)) + np.eye(d)) / 2
        above = int(round(np.trace(project)))
        if not 0 < above < d:
            continue
        basis = rng.standard_normal((d, above))
        for _ in range(2):
            basis, _ = np.linalg.qr(project @ basis[:, :above], mode="complete")
        left = np.linalg.norm(basis[:, above:].T @ a @ basis[:, :above])
        if best is None or left < best[0]:
            best = left, basis[:, :above], basis[:, above:]
        if left < 1e-14 * d * size:
            break
    return best and best[1:]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as rows.

    Of the two signs of an eigenvector, the one with a positive largest entry is taken.
    """
    rng, size = np.random.default_rng(13), float(np.linalg.norm(covariance))
    open_parts, vectors = [np.eye(len(covariance))], []
    while open_parts:
        basis = open_parts.pop()
        halves = None
        if basis.shape[1] > 1:
            inner = basis.T @ covariance @ basis
            halves = split_space((inner + inner.T) / 2, size, rng)
        if halves:
            open_parts += [basis @ half for half in halves]
        else:
            vectors.append(basis)
    found = np.linalg.qr(np.hstack(vectors))[0].T if vectors else np.zeros((0, 0))
    values = np.einsum("ij,jk,ik->i", found, covariance, found)
    found, values = found[np.argsort(-values)], -np.sort(-values)
    peaks = found[np.arange(len(found)), np.abs(found).argmax(1)] if len(found) else np.zeros(0)
    return values, found * np.where(peaks < 0, -1, 1)[:, None]


def merge_moments(a: tuple, b: tuple) -> tuple:
    """Count, sums and centred products of two sets of vectors together."""
    (n, s, m), (k, t, p) = a, b
    if not n or not k:
        return b if not n else a
    apart = s / n - t / k
    return n + k, s + t, m + p + np.outer(apart, apart) * (n * k / (n + k))


@dataclass
class Whitening:
    """What whitens a vector of steps: count and sums of the fitted vectors, variances and components, total variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float
    error: float  # largest entry of the whitened vectors' covariance minus the identity


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def in_steps(vector: Column) -> Column:
    """Entries as whole numbers of 1/64, rounded down."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))))


def fit_whitening(vectors: DataFrame, steps_col: str = "steps", most: int = 16) -> Whitening | None:
    """Fit on each different vector once; None without vectors.

    All vectors must have the same length, or the one most of them have is taken (of equals, the longest).
    At most `most` components are kept, and none along which the vectors do not vary.
    """
    different = f"{new_work_dir(vectors.sparkSession, 'whitening')}/different"
    vectors.select(F.col(steps_col).alias("v")).distinct().write.parquet(different)
    stored = vectors.sparkSession.read.parquet(different)
    lengths = stored.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return None
    d = lengths["d"]

    def pack(moments: tuple) -> pa.RecordBatch:
        n, s, m = moments
        return pa.RecordBatch.from_pydict({
            "n": pa.array([n], pa.int64()), "s": pa.array([s.tolist()], pa.list_(pa.int64())),
            "m": pa.array([m.ravel().tolist()], pa.list_(pa.float64()))})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = (0, np.zeros(d, np.int64), np.zeros((d, d)))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, d)
            if len(x):
                s = x.sum(0)
                centred = x - s / len(x)
                total = merge_moments(total, (len(x), s, centred.T @ centred))
        yield pack(total)

    def unpack(rows: list[dict]) -> tuple:
        total = (0, np.zeros(d, np.int64), np.zeros((d, d)))
        for row in rows:
            total = merge_moments(total, (row["n"], np.array(row["s"], np.int64), np.array(row["m"]).reshape(d, d)))
        return total

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = (0, np.zeros(d, np.int64), np.zeros((d, d)))
        for batch in batches:
            total = merge_moments(total, unpack(batch.to_pylist()))
        yield pack(total)

    kinds = "n long, s array<long>, m array<double>"
    partial = stored.where(F.size("v") == d).mapInArrow(add_up, kinds)
    n, sums, products = unpack(partial.repartition(SUMS).mapInArrow(join_up, kinds).collect())
    covariance = products / n
    variances, components = principal_components(covariance)
    kept = np.flatnonzero(variances > max(variances.max(initial=0) * FLAT, 0))[:most]
    variances, components = variances[kept], components[kept]
    scaled = components / np.sqrt(variances)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(kept))).max(initial=0)
    return Whitening(n, sums, variances, components, float(np.trace(covariance)), float(error))


def whiten_vectors(rows: DataFrame, fitted: Whitening, steps_col: str = "steps") -> DataFrame:
    """`rows` with `whitened`, an array with one number for each component, and `deviation`.

    `deviation` is the sum over all entries of (n * entry - sum)^2, exactly, or null where that is no
    64-bit number.  Vectors of another length than the fitted ones have null in both.  Columns of
    these names are replaced, all others stay.
    """
    rows = rows.drop("whitened", "deviation")
    schema = T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    shared = rows.sparkSession.sparkContext.broadcast(fitted)  # dimensions times components, whatever the input

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        d, scaled = len(fit.sums), (fit.components / np.sqrt(fit.variances)[:, None]).T
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(steps_col))
            fits = column.value_lengths().fill_null(-1).to_numpy() == d
            x = column.filter(pa.array(fits)).flatten().to_numpy().reshape(-1, d)
            small = np.abs(x.astype(float) * fit.n - fit.sums).max(1, initial=0) < np.sqrt(2.0**62 / max(d, 1))
            apart = np.where(small[:, None], x * fit.n - fit.sums, 0)
            exact = (apart**2).sum(1)
            centred = np.where(small[:, None], apart / fit.n, x - fit.sums / fit.n)
            found = centred @ scaled
            ends = np.append(0, np.cumsum(fits)) * scaled.shape[1]
            deviation, valid = np.zeros(len(fits), np.int64), np.zeros(len(fits), bool)
            deviation[fits], valid[fits] = exact, small
            whitened = pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.append(~fits, False)), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, whitened, pa.array(deviation, mask=~valid)], [*batch.schema.names, "whitened", "deviation"])

    return rows.mapInArrow(whiten, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each embedding and component, with the component's share of the variance.

    Embeddings that are null or hold null or infinite entries are left out.  Without any, or if all are equal, there are no rows.
    """
    table = read_table(spark, folder, "embeddings")
    rows = table.where(usable(F.col("embedding"))).select("vec_id", in_steps(F.col("embedding")).alias("steps"))
    fitted = fit_whitening(rows)
    if fitted is None:
        fitted = Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
        rows = rows.limit(0)
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances]).cast("array<double>")
    return whiten_vectors(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.error).alias("identity_error"))
