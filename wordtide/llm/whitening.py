"""Principal components of vectors, and vectors whitened with them.

The centred vectors form a matrix X that is never gathered.  Golub-Kahan-Lanczos
steps turn it into a small matrix with two diagonals: a direction v gives X v, one
number per vector, and these give back X'(X v), one number per dimension.  Each step
is one pass over the vectors that returns a few numbers per dimension.  Every new
direction is made orthogonal to all earlier ones, on both sides.  The singular
values and vectors of the small matrix give the components and their deviations.

The left directions u hold a number for every vector, so they are not stored: each is
X w for a short w, and its product with another, X p, is w'(X'X p), which the pass
returns anyway.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a block, and bytes of vectors that a task works through in each pass.
BLOCK, TASK_BYTES = 4096, 64 << 20
#: What is below this share of the whole is taken for rounding.
_ROUNDING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned from ``count`` vectors.

    ``sums`` holds their sum per dimension, exact for integers.  ``shift`` and
    ``rest`` add up to the mean.  ``directions`` has a unit column per component, by
    falling ``deviations``, and ``explained`` is its share of the total variance.
    ``identity_error`` is the largest absolute entry of the whitened vectors'
    covariance minus the identity.
    """

    count: int
    sums: np.ndarray
    shift: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened vectors, one a row."""
        return (vectors - self.shift - self.rest) @ (self.directions / self.deviations)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is no null, not empty, and holds finite numbers only."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < math.inf))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))


def bidiagonal_components(product: Callable[[np.ndarray], tuple[np.ndarray, float]], dims: int, total: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (columns) and singular values of a matrix X with ``dims`` columns.

    ``product(t)`` returns X'(X t) and the squared length of X t.  ``total`` is the sum
    of the squares in X.  Directions in which X is zero are left out.
    """
    rng, limit = np.random.default_rng(0), _ROUNDING * math.sqrt(total)
    right = np.zeros((dims, 0))
    left, back = np.zeros((dims, 0)), np.zeros((dims, 0))  # u = X left, and back = X'u
    alphas, betas, residual, beta = [], [], np.zeros(dims), 0.0
    while len(alphas) < dims and total - np.square(alphas + betas[:-1]).sum() > _ROUNDING * total:
        if beta <= limit:  # nothing leads on from here: begin anew in what is left
            beta, residual = 0.0, rng.normal(size=dims)
        for _ in range(2):
            residual = residual - right @ (right.T @ residual)
        v = residual / np.linalg.norm(residual)
        right = np.column_stack((right, v))
        t = v - beta * left[:, -1] if beta else v
        forth, square = product(t)
        along = left.T @ forth
        t, forth, alpha = t - left @ along, forth - back @ along, math.sqrt(max(0.0, square - along @ along))
        if alpha <= limit:
            t, forth, alpha = np.zeros(dims), np.zeros(dims), 0.0
        left, back = np.column_stack((left, t / (alpha or 1))), np.column_stack((back, forth / (alpha or 1)))
        alphas.append(alpha)
        residual = back[:, -1] - alpha * v
        for _ in range(2):
            residual = residual - right @ (right.T @ residual)
        beta = float(np.linalg.norm(residual))
        betas.append(beta)
        if len(alphas) > wanted and len(alphas) % 16 == 0 and _settled(alphas, betas, total, wanted):
            break
    if not alphas:
        return right, np.zeros(0)
    _, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
    kept = values[:wanted] > limit
    return (right @ turned.T)[:, :wanted][:, kept], values[:wanted][kept]


def _settled(alphas: list[float], betas: list[float], total: float, wanted: int) -> bool:
    """Whether more steps would change no wanted component, nor find another as large."""
    turned, values, _ = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
    unseen = total - np.square(alphas + betas[:-1]).sum()
    return betas[-1] * np.abs(turned[-1, :wanted]).max() <= 1e-14 * values[0] and unseen < values[wanted - 1] ** 2


def _added(blocks: RDD, each: Callable[[np.ndarray], tuple]) -> tuple:
    """The sums over all blocks of what ``each`` returns, added up on the executors first."""
    add = lambda a, b: b if a is None else a if b is None else tuple(x + y for x, y in zip(a, b, strict=True))
    return blocks.treeAggregate(None, lambda so_far, block: add(so_far, each(block)), add)


def _blocks(vectors: DataFrame, dims: int) -> RDD:
    """The vectors as matrices of up to ``BLOCK`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                yield pa.record_batch({"block": pa.array([batch.column(0).slice(at, BLOCK).flatten().to_numpy().tobytes()], pa.binary())})

    kind = vectors.schema["embedding"].dataType.elementType.typeName()
    dtype = np.int64 if kind in ("byte", "short", "integer", "long") else np.float64
    cast = F.col("embedding").cast("array<long>" if dtype is np.int64 else "array<double>")
    return vectors.select(cast).mapInArrow(run, "block binary").rdd.map(lambda row: np.frombuffer(row[0], dtype).reshape(-1, dims))


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn the leading components of all usable vectors in ``embedding``.

    Vectors that are null, empty or hold a null or a number that is not finite take no
    part, and neither do those of another length than most have.  Repeated rows count
    each.  There are fewer components when the vectors vary in fewer directions, and
    none when all are equal.  Without usable vectors there is no result.

    The vectors are kept in the executors' memory, or on their disks, for the passes.
    A lost executor's part is read again.
    """
    sizes = usable(vectors).groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if sizes is None:
        return None
    dims, count = sizes
    sc = vectors.sparkSession.sparkContext
    tasks = max(math.ceil(count * dims * 8 / TASK_BYTES), min(sc.defaultParallelism, math.ceil(count / BLOCK)))
    blocks = _blocks(usable(vectors).where(F.size("embedding") == dims), dims).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums, = _added(blocks, lambda x: (x.sum(axis=0),))
        shift = np.rint(sums / count)
        rests, = _added(blocks, lambda x: ((x - shift).sum(axis=0),))
        rest = rests / count
        total, = _added(blocks, lambda x: (np.square(x - shift - rest).sum(),))

        def product(t: np.ndarray) -> tuple[np.ndarray, float]:
            def each(x: np.ndarray) -> tuple:
                centred = x - shift - rest
                forth = centred @ t
                return centred.T @ forth, forth @ forth
            return _added(blocks, each)

        directions, values = bidiagonal_components(product, dims, float(total), components)
        found = Whitening(count, sums, shift, rest, directions, values / math.sqrt(count), np.square(values) / total if total else values, 0.0)
        if not len(values):
            return found

        def moments(x: np.ndarray) -> tuple:
            white = found(x)
            return white.T @ white, white.sum(axis=0)
        squares, means = _added(blocks, moments)
        error = np.abs(squares / count - np.outer(means, means) / count**2 - np.eye(len(values))).max()
        return Whitening(**{**vars(found), "identity_error": float(error)})
    finally:
        blocks.unpersist()


def whitened_vectors(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """All columns of the usable vectors, and ``whitened``: a number per component."""
    rows = usable(vectors).where(F.size("embedding") == len(whitening.sums))
    schema = rows.select("*", F.lit(None).cast("array<double>").alias("whitened")).schema
    place, width = rows.columns.index("embedding"), len(whitening.deviations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = whitening(batch.column(place).flatten().to_numpy().reshape(len(batch), -1))
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))], names=schema.names)

    return rows.mapInArrow(run, schema)
