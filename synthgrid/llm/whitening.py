"""Whitens embeddings: independent leading components of unit variance.

Spark gathers the sums and the covariance of the distinct vectors, which are as small as the square of the dimension.
The spectrum of the covariance is then sliced: an LDLᵀ factorisation of the shifted matrix counts the eigenvalues above
any shift, bisection isolates each leading one, Rayleigh quotient iteration finds it, and two last counts certify its
number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint

STEPS_A_UNIT = 256
COMPONENTS = 4
#: Quantised components are held within these bounds, so that sums over billions of vectors fit 64 bits.
LARGEST = 2**31 - 1
_CLOSE = 1e-11


class Whitening(NamedTuple):
    """What :func:`learn` finds; ``basis`` has one column for each component, ``sums`` are exact."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


def quantised(vector: Column, steps: int = STEPS_A_UNIT) -> Column:
    """``floor(steps * c)`` of each component; null if the vector or a component is null or not finite."""
    number = lambda c: c.cast("double")
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(number(c)) < float("inf"), F.lit(False)) & ~F.isnan(number(c)))
    grid = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(number(c) * steps))).cast("bigint")
    return F.when(whole, F.transform(vector, grid))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _total(vectors: DataFrame, size: int, summed) -> np.ndarray:
    """``summed(rows)``, ``size`` numbers for each batch of vectors, added up by Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + summed(_matrix(batch.column(0)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["cell", "value"])

    kind = "bigint" if summed is _sums else "double"
    cells = vectors.mapInArrow(partial, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow()
    total = np.zeros(size, np.int64 if kind == "bigint" else np.float64)
    total[found.column("cell").to_numpy()] = found.column("value").to_numpy()
    return total


def _sums(rows: np.ndarray) -> np.ndarray:
    return rows.sum(axis=0)


def covariance(vectors: DataFrame, count: int, mean: np.ndarray, basis: np.ndarray | None = None) -> np.ndarray:
    """Covariance of a column of vectors, centred before multiplying; with ``basis``, of their projections."""
    size = len(mean) if basis is None else basis.shape[1]
    upper = np.triu_indices(size)

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean if basis is None else (rows - mean) @ basis
        return (centred.T @ centred)[upper]

    out = np.zeros((size, size))
    out[upper] = _total(vectors, len(upper[0]), products) / count
    return out + np.triu(out, 1).T


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of LDLᵀ, with pivots of one or two rows."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(initial=0), abs(shift))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        off = np.abs(rest - np.diag(np.diag(rest)))
        top = int(diagonal.argmax())
        if diagonal[top] >= 0.64 * off.max():
            if diagonal[top] <= tiny:
                break  # the rest is zero: eigenvalues equal to the shift
            above += rest[top, top] > 0
            chosen = [top]
        else:
            above += 1  # a block of two rows with a negative determinant: one eigenvalue on each side
            chosen = list(np.unravel_index(off.argmax(), off.shape))
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _solved(matrix: np.ndarray, shift: float, vector: np.ndarray, scale: float) -> np.ndarray:
    """One step of inverse iteration; a shift that hits an eigenvalue exactly is moved by a rounding error."""
    for nudge in (0.0, 4e-16 * scale, 4e-15 * scale):
        try:
            out = np.linalg.solve(matrix - (shift + nudge) * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            continue
        if np.isfinite(out).all():
            return out
    return vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Directions without variance are left out.  Of equal eigenvalues, any orthonormal vectors are given.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    values: list[float] = []
    vectors = np.zeros((len(matrix), 0))
    random = np.random.default_rng(11)
    while len(values) < min(most, len(matrix)) and scale > 0:
        number = len(values) + 1
        low, high = -scale * _CLOSE, scale * (1 + _CLOSE)
        counts = [eigenvalues_above(matrix, low), 0]
        apart = lambda v: v - vectors @ (vectors.T @ v)
        while True:
            if (counts[0] > number or counts[1] < number - 1) and high - low > scale * _CLOSE:
                isolated = False
            else:
                start = apart(random.normal(size=len(matrix)))
                shift, isolated = (low + high) / 2, True
                for step in range(40):
                    start = apart(_solved(matrix, shift, start / np.linalg.norm(start), scale))
                    start /= np.linalg.norm(start)
                    value = float(start @ matrix @ start)
                    if np.linalg.norm(matrix @ start - value * start) <= 4e-15 * scale:
                        break
                    shift = value if step > 1 and low <= value <= high else shift
                isolated = low - scale * _CLOSE <= value <= high + scale * _CLOSE
            if isolated:
                break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, counts[0] = middle, above
            else:
                high, counts[1] = middle, above
        if value <= scale * _CLOSE:
            break
        margin = 10 * scale * _CLOSE
        if not eigenvalues_above(matrix, value + margin) < number <= eigenvalues_above(matrix, value - margin):
            raise ArithmeticError(f"eigenvalue {value} is not number {number}")
        values.append(value)
        vectors = np.column_stack([vectors, start])
    return np.array(values), vectors


def learn(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learns from the distinct vectors of a one-column table of integer lists of one length."""
    distinct = reliable_checkpoint(vectors.distinct())
    count = distinct.count()
    first = distinct.first()
    size = len(first[0]) if first else 0
    if not size:
        empty = np.zeros(0)
        return Whitening(count, np.zeros(0, np.int64), empty, np.zeros((0, 0)), empty, 0.0)
    sums = _total(distinct, size, _sums)
    matrix = covariance(distinct, count, sums / count)
    values, basis = leading_eigenpairs(matrix, components)
    basis = basis / np.sqrt(values)
    error = np.abs(covariance(distinct, count, sums / count, basis) - np.eye(len(values))).max(initial=0) if len(values) else 0.0
    return Whitening(count, sums, values, basis, values / max(np.trace(matrix), 1e-300), float(error))


def deviations(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row from the mean, times ``count`` squared."""
    largest = float(np.abs(rows).max(initial=0)) * count + float(np.abs(sums).max(initial=0))
    if rows.shape[1] * largest**2 >= 2.0**62:
        rows = rows.astype(object)
    apart = rows * count - sums
    return (apart * apart).sum(axis=1)


def of_usual_length(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has the most frequent length; of equally frequent ones, the longest."""
    usual = (vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("n")).count()
             .orderBy(F.desc("count"), F.desc("n")).first())
    return vectors.where(F.size(column) == (usual["n"] if usual else -1))


def with_whitened(vectors: DataFrame, found: Whitening, column: str, into: str = "whitening") -> DataFrame:
    """Adds ``into``: ``whitened``, a number for each component, and ``deviation``, see :func:`deviations`."""
    mean = found.mean

    @F.arrow_udf("struct<whitened:array<double>,deviation:decimal(38,0)>")
    def whiten(lists: pa.Array) -> pa.Array:
        rows = _matrix(lists)
        size = found.basis.shape[1]
        numbers = (rows - mean) @ found.basis if size and len(rows) else np.zeros((len(rows), 0))
        cuts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size)
        apart = deviations(rows, found.count, found.sums) if rows.size else np.zeros(len(rows), np.int64)
        if apart.dtype == object:
            exact = pa.array([str(x) for x in apart], pa.string()).cast(pa.decimal128(38, 0))
        else:
            exact = pa.array(apart).cast(pa.decimal128(38, 0))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(cuts, pa.array(numbers.ravel())), exact], ["whitened", "deviation"])

    return vectors.withColumn(into, whiten(F.col(column)))


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` of each usable ``embedding``.

    Embeddings that are null, hold a null or non-finite number, or have another length than most, are dropped.
    Repeated vectors count once in what is learned, and each keeps its rows.  Components without variance give no
    rows; neither does an empty table.  A deviation beyond 64 bits is null.
    """
    rows = of_usual_length(embeddings.select("vec_id", quantised(F.col("embedding")).alias("vector")), "vector")
    found = learn(rows.select("vector"), components)
    shares = F.lit(found.explained.tolist() or None).cast("array<double>")
    return with_whitened(rows, found, "vector").select(
        "vec_id", F.posexplode("whitening.whitened").alias("place", "whitened"), "whitening.deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
