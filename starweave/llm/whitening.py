"""Whitened embeddings: projections on the main components, each scaled to variance one.

Vectors are first put on a whole-number grid (64 steps to the unit), so that sums
and deviations are exact.  Their covariance is factored by Cholesky decomposition
with pivoting.  One-sided Jacobi rotations then make the factor's columns orthogonal:
a column's squared norm is an eigenvalue of the covariance, its direction the
component.  Only matrices of the embedding's width reach the driver.

Rows whose vector is null, or holds null, infinite or undefined entries, are left
out.  Repeated rows each count.  Directions in which the vectors don't differ have
no component, so equal vectors alone, or a single one, give no rows, nor does an
empty table.  Vectors of several widths are an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.common import read_table, summed

MAX_COMPONENTS = 32
STEPS, OFFSET = 64, 1_000_000
#: A pivot this small beside the largest variance is rounding, not spread.
FLAT = 1e-12
#: Columns count as orthogonal below this cosine.
ORTHOGONAL = 1e-15
LARGEST_LONG = 2 ** 63 - 1

Batches = Iterator[pa.RecordBatch]


def usable(vectors: DataFrame) -> DataFrame:
    """Ids and vectors, without those that hold anything but finite numbers."""
    bad = F.exists("embedding", lambda c: F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(True)))
    return vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~bad)


def on_grid(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows of whole numbers."""
    widths = np.diff(column.offsets.to_numpy())
    if (widths != widths[0]).any():
        raise ValueError(f"vectors have several widths: {sorted(set(widths.tolist()))}")
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(len(column), widths[0]) + OFFSET


def partial_sums(of_rows: Callable[[np.ndarray], np.ndarray]) -> Callable[[Batches], Batches]:
    """Adds up a vector computed from each batch of grid rows, to one row per partition."""
    def run(batches: Batches) -> Batches:
        total = sum(of_rows(on_grid(batch.column("embedding"))) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float64).tobytes()], pa.binary())], ["sums"])

    return run


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L L' = ``matrix``, its rows in the matrix's own order and as many columns as its rank.

    Each step takes the largest variance that is left; with its rows in the order taken, L is triangular.
    """
    left = np.diag(matrix).copy()
    smallest = FLAT * max(left.max(initial=0.0), 0.0)
    columns: list[np.ndarray] = []
    while len(columns) < len(matrix) and left.max() > smallest:
        pivot = int(left.argmax())
        column = matrix[:, pivot] - sum((done * done[pivot] for done in columns), np.zeros(len(matrix)))
        column /= np.sqrt(left[pivot])
        column[left == -np.inf] = 0.0
        columns.append(column)
        left -= column * column
        left[pivot] = -np.inf
    return np.array(columns).T.reshape(len(matrix), len(columns))


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor factor'``, falling, and their components as columns.

    Pairs of columns are rotated until all are orthogonal.
    """
    columns = factor.T.copy()
    turned = True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b, c = columns[i] @ columns[i], columns[j] @ columns[j], columns[i] @ columns[j]
                if abs(c) <= ORTHOGONAL * len(columns) * np.sqrt(a * b):
                    continue
                turned = True
                zeta = (b - a) / (2 * c)
                tangent = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1.0, zeta))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[[i, j]] = cosine * columns[i] - cosine * tangent * columns[j], cosine * tangent * columns[i] + cosine * columns[j]
    norms = np.sqrt((columns ** 2).sum(axis=1))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (columns[order] / norms[order, None]).T


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: the number of vectors, their exact sums, and scaled components as columns."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    #: Each component's share of the whole variance.
    explained: np.ndarray

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (grid * self.n - self.sums) / self.n

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.scaled


def exact_sums(vectors: DataFrame) -> tuple[int, np.ndarray] | None:
    """The number of vectors and their sums per dimension, in halves that floating-point numbers add exactly."""
    def halves(grid: np.ndarray) -> np.ndarray:
        sums = grid.sum(axis=0)
        return np.concatenate([[len(grid)], sums >> 26, sums & (2 ** 26 - 1)])

    total = summed(vectors.mapInArrow(partial_sums(halves), "sums binary"))
    if total is None:
        return None
    high, low = total[1:].astype(np.int64).reshape(2, -1)
    return int(total[0]), (high << 26) + low


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The main components of the vectors' covariance; None without vectors."""
    if (found := exact_sums(vectors)) is None:
        return None
    n, sums = found

    def scatter(grid: np.ndarray) -> np.ndarray:
        centred = (grid * n - sums) / n
        return (centred.T @ centred).ravel()

    total = summed(vectors.mapInArrow(partial_sums(scatter), "sums binary"))
    covariance = total.reshape(len(sums), len(sums)) / n
    values, directions = jacobi(pivoted_cholesky(covariance))
    values, directions = values[:components], directions[:, :components]
    return Whitening(n, sums, directions / np.sqrt(values), values / max(np.trace(covariance), np.finfo(float).tiny))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity, in its worst entry."""
    def scatter(grid: np.ndarray) -> np.ndarray:
        white = fitted.apply(grid)
        return (white.T @ white).ravel()

    width = len(fitted.explained)
    total = summed(vectors.mapInArrow(partial_sums(scatter), "sums binary"))
    return float(np.abs(total.reshape(width, width) / fitted.n - np.eye(width)).max())


def deviations(grid: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Squared distances from the mean, times the squared number of vectors; null beyond 64 bits."""
    apart = grid * fitted.n - fitted.sums
    if (apart.astype(np.float64) ** 2).sum(axis=1).max() < 2 ** 62:
        return (apart ** 2).sum(axis=1).tolist()
    exact = [sum(entry * entry for entry in row) for row in apart.tolist()]
    return [value if value <= LARGEST_LONG else None for value in exact]


WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = MAX_COMPONENTS) -> DataFrame:
    """One row per usable vector and component; see ``WHITENED`` for the columns."""
    vectors = usable(vectors)
    fitted = fit(vectors, components)
    if fitted is None or not len(fitted.explained):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    error, width = identity_error(vectors, fitted), len(fitted.explained)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            if not len(batch):
                continue
            grid = on_grid(batch.column("embedding"))
            rows = np.repeat(np.arange(len(grid)), width)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(grid))),
                pa.array(np.full(len(rows), fitted.n)),
                pa.array(deviations(grid, fitted), pa.int64()).take(pa.array(rows)),
                pa.array(fitted.apply(grid).ravel()), pa.array(np.tile(fitted.explained, len(grid))),
                pa.array(np.full(len(rows), error))], [part.split()[0] for part in WHITENED.split(", ")])

    return vectors.mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All usable ``embeddings``, projected on up to 32 components of variance one."""
    return whiten(read_table(spark, root, "embeddings"))
