"""Embedding whitening: the leading principal components of vectors, and the vectors in their terms,
each component scaled to variance one.

The covariance V is never formed. A pass over the vectors gives V·Q for a narrow block Q: every task
centres its vectors and adds up Xᵀ(XQ). A block of random directions is filtered by a Chebyshev
polynomial of V, which damps the part of the spectrum that isn't wanted, then made orthonormal (QR) and
turned to its best directions (Rayleigh-Ritz). That repeats until the residuals V·q - e·q certify the wanted
components. The lower end of the damped part comes from a Lanczos run that rides along with the passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize

COMPONENTS = 32
# Directions carried along besides the wanted ones. The more, the fewer passes.
SPARE = 16
DEGREE = 10
# A filter that amplifies one wanted component so much more than another would drown the other in rounding.
MOST_UNEVEN = 1e8
# The largest residual of a wanted component, as a share of the largest eigenvalue.
CERTIFIED = 1e-14
MOST_ROUNDS = 60
# Eigenvalues below this share of the largest are rounding: the vectors don't extend that way.
LEAST_EIGENVALUE = 1e-12

Multiply = Callable[[np.ndarray], np.ndarray]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def _summed(vectors: DataFrame, size: int, shape: tuple[int, ...], partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``partial`` over blocks of vectors. Each task adds up its own, and what reaches the driver
    has the size of one such array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += partial(_matrix(batch.column(0), size))
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["total"])

    parts = vectors.mapInArrow(add, "total array<double>").select(F.posexplode("total").alias("place", "part"))
    found = parts.groupBy("place").agg(F.sum("part").alias("total")).toPandas()
    total = np.zeros(int(np.prod(shape)))
    total[found["place"]] = found["total"]
    return total.reshape(shape)


class _Passes:
    """V times a block. One more column of each pass extends a Lanczos run, which bounds V's spectrum from below."""

    def __init__(self, multiply: Multiply, size: int, seed: int):
        self._multiply = multiply
        start = np.random.default_rng(seed).standard_normal(size)
        self._steps, self._diagonal, self._beside = [start / np.linalg.norm(start)], [], []

    def __call__(self, block: np.ndarray) -> np.ndarray:
        if len(self._steps) == len(self._diagonal):
            return self._multiply(block)
        image = self._multiply(np.column_stack([block, self._steps[-1]]))
        rest, known = image[:, -1], np.array(self._steps)
        self._diagonal.append(self._steps[-1] @ rest)
        for _ in range(2):
            rest = rest - known.T @ (known @ rest)
        self._beside.append(np.linalg.norm(rest))
        if self._beside[-1] > 1e-8 * abs(self._diagonal[0]) and len(known) < len(rest):
            self._steps.append(rest / self._beside[-1])
        return image[:, :-1]

    def floor(self) -> float:
        beside = np.diag(self._beside[:-1], 1)
        return max(0.0, np.linalg.eigvalsh(np.diag(self._diagonal) + beside + beside.T)[0] - self._beside[-1])


def _damped(passes: _Passes, block: np.ndarray, image: np.ndarray, values: np.ndarray, wanted: int) -> np.ndarray:
    """A Chebyshev polynomial of V times ``block``, small on the spectrum below the block's least value.
    ``image`` is V times ``block``, so the first step takes no pass."""
    cut = values[-1]
    floor = min(passes.floor(), 0.999 * cut)
    centre, half = (cut + floor) / 2, (cut - floor) / 2
    growth = np.arccosh(np.maximum((values[[0, wanted - 1]] - centre) / half, 1.0))
    degree = int(np.clip(np.log(MOST_UNEVEN) / max(growth[0] - growth[1], 1e-9), 1, DEGREE))
    before, now = block, (image - centre * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 / half * (passes(now) - centre * now) - before
    return now / np.linalg.norm(now, axis=0)


def leading_eigenvectors(multiply: Multiply, size: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of a symmetric V without negative eigenvalues, the
    largest first. ``multiply`` gives V times a block. Values that are nothing but rounding are left out."""
    wanted = min(wanted, size)
    passes = _Passes(multiply, size, seed)
    block = np.linalg.qr(np.random.default_rng(seed + 1).standard_normal((size, min(size, wanted + SPARE))))[0]
    last = np.inf
    for _ in range(MOST_ROUNDS):
        image = passes(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        real = int((values[:wanted] > LEAST_EIGENVALUE * max(values[0], 0)).sum())
        if not real:
            return values[:0], block[:, :0]
        worst = np.linalg.norm(image - block * values, axis=0)[:real].max() / values[0]
        # Near the limits of rounding the residual stops falling.
        if worst <= CERTIFIED or (worst <= 100 * CERTIFIED and worst > last / 2) or block.shape[1] == size:
            return values[:real], block[:, :real]
        last = worst
        block = np.linalg.qr(_damped(passes, block, image, values, real))[0]
    raise RuntimeError(f"the components were not certified: a residual of {worst:.1e} is left")


@dataclass
class Whitening:
    """The mean of the vectors it was fitted to, their number, the components (columns), their
    variances, and the total variance."""

    n: int
    sums: list[int | float]
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / np.sqrt(self.variances))


def fit(vectors: DataFrame, column: str = "x", components: int = COMPONENTS) -> Whitening | None:
    """Fit to all vectors in ``column``, arrays of numbers of one length without gaps. None if there are none.

    ``vectors`` is read once a pass, so it should be a written table.
    """
    sums = vectors.select(F.posexplode(column).alias("place", "entry")).groupBy("place").agg(F.count("*").alias("n"), F.sum("entry").alias("sum")).orderBy("place").collect()
    if not sums:
        return None
    n, size = sums[0]["n"], len(sums)
    mean = np.array([r["sum"] / n for r in sums])
    only = vectors.select(column)

    def multiply(block: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ block)

        return _summed(only, size, block.shape, partial) / n

    values, directions = leading_eigenvectors(multiply, size, components)
    total = _summed(only, size, (1,), lambda x: np.array([np.square(x - mean).sum()]))[0] / n
    return Whitening(n, [r["sum"] for r in sums], directions, values, float(total))


def identity_error(vectors: DataFrame, known: Whitening, column: str = "x") -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    size, k = known.components.shape

    def partial(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([known.whiten(x), np.ones(len(x))])
        return z.T @ z

    moments = _summed(vectors.select(column), size, (k + 1, k + 1), partial) / known.n
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(k)).max()) if k else 0.0


def whiten(vectors: DataFrame, known: Whitening, column: str = "x", out: str = "whitened") -> DataFrame:
    """``vectors`` with ``out``, their coordinates along the components as an ``array<double>``."""
    size = len(known.sums)

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        z = known.whiten(_matrix(x, size))
        return pa.ListArray.from_arrays(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1], z.ravel())

    return vectors.withColumn(out, project(F.col(column)))


def without_gaps(table: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector isn't null and holds neither null, infinite nor NaN entries. Of vectors of several
    lengths, the commonest length stays (of equally common ones the longest); empty vectors never do."""
    entry_is_number = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    whole = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & entry_is_number)
    common = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == (common["size"] if common else 0))


def _deviation(known: Whitening) -> Column:
    """The sum over all dimensions of (n·x - S)², exact; null if it takes more than 64 bits."""
    sums = F.array(*[F.lit(s).cast("decimal(38,0)") for s in known.sums])
    off = F.zip_with("x", sums, lambda x, s: (F.lit(known.n).cast("decimal(19,0)") * x.cast("decimal(18,0)") - s).cast("decimal(19,0)"))
    squares = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + (d * d).cast("decimal(38,0)")).cast("decimal(38,0)"))
    return squares.try_cast("long")


def whitening_report(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector and component: the coordinate, the component's share of the variance, and how well the
    whole came out.

    Entries are first rounded down to 64ths, so that their sums are exact. Null and repeated keys stay as
    they are. A table without whole vectors gives an empty result, and so do vectors that are all equal.
    """
    spark = embeddings.sparkSession
    def entry(c: Column) -> Column:
        return F.floor(c.cast("double") * 64).cast("long") + 1_000_000

    rounded = without_gaps(embeddings.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector").select("key", F.transform("vector", entry).alias("x"))
    vectors = materialize(rounded, work_path(spark, "whitening", new_run_id()))
    known = fit(vectors)
    schema = f"{key} {embeddings.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if known is None or not len(known.variances):
        return spark.createDataFrame([], schema)
    error = identity_error(vectors, known)
    shares = F.array(*[F.lit(float(e / known.total)) for e in known.variances])
    each = whiten(vectors, known).select("key", _deviation(known).alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        F.col("key").alias(key), (F.col("place") + 1).cast("int").alias("component"), F.lit(known.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
