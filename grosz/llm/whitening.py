"""Whitening embeddings: uncorrelated components of unit variance, the strongest first.

Spark sums the centred covariance: each task multiplies its own vectors, and only
sums by pair of dimensions are shuffled.  The matrix, whose size depends on the
dimension alone, is then decomposed on the driver: Householder reflections make it
tridiagonal, bisection by Sturm counts finds its largest eigenvalues, and inverse
iteration their vectors.  Every task gets the components to project its vectors.

Entries are whole numbers, ``floor(scale * entry) + offset``, so that sums of them
and deviations from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.llm.common import table

SCALE = 64
OFFSET = 1_000_000
LEAST_SHARE = 1e-12  # of all variance; a component below it is rounding noise
CLUSTER_GAP = 1e-3  # eigenvalues nearer than this part of the norm share an orthogonal basis
STEPS = 5


@dataclass(frozen=True)
class Whitening:
    """What projecting a vector needs: the count and sums of the fitted vectors, and the components."""

    count: int
    sums: list[int]
    components: np.ndarray  # one column for each
    variances: np.ndarray
    explained: np.ndarray

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        return _centred(numbers, self.count, self.sums) @ (self.components / np.sqrt(self.variances))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and the off-diagonal of ``turn.T @ matrix @ turn`` for a symmetric matrix, and ``turn``."""
    a = np.array(matrix, np.float64)
    turn = np.eye(len(a))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), turn


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, each bisected until its bounds meet."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += 1e-12 * np.abs(high) + np.finfo(float).tiny
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) ** 2 + np.finfo(float).tiny
    rank = np.arange(1, k + 1)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        # The signs of the Sturm sequence tell how many eigenvalues exceed each middle.
        above, pivot = np.zeros(k, np.int64), np.ones(k)
        for d, e in zip(diagonal, np.append(0, off), strict=True):
            pivot = d - middle - e * e / pivot
            pivot[pivot == 0] = -least
            above += pivot > 0
        low, high = np.where(above >= rank, middle, low), np.where(above >= rank, high, middle)


def _solved(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve the shifted tridiagonal system by elimination with row exchanges; a vanishing pivot becomes tiny."""
    size = len(diagonal)
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    rows = np.zeros((size, 3))  # each row from its pivot on
    rows[:, 0] = diagonal - shift
    rows[:-1, 1] = off
    b = right.copy()
    for i in range(size - 1):
        below = np.array([off[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            b[i], b[i + 1] = b[i + 1], b[i]
        if rows[i, 0] == 0:
            rows[i, 0] = tiny
        factor = below[0] / rows[i, 0]
        rows[i + 1, :2] = below[1:] - factor * rows[i, 1:]
        b[i + 1] -= factor * b[i]
    if abs(rows[-1, 0]) < tiny:
        rows[-1, 0] = tiny
    for i in range(size - 1, -1, -1):
        b[i] -= rows[i, 1 : size - i] @ b[i + 1 : i + 3]
        b[i] /= rows[i, 0]
    return b


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix in columns, by inverse iteration at its falling eigenvalues."""
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    start = np.random.default_rng(1)
    found = np.zeros((len(diagonal), len(values)))
    first = 0  # of the cluster
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * norm:
            first = k
        near = found[:, first:k]
        vector = start.normal(size=len(diagonal))
        for _ in range(STEPS):
            vector = _solved(diagonal, off, value, vector / np.linalg.norm(vector))
            vector /= np.abs(vector).max()
            for _ in range(2):  # once more, for what rounding leaves
                vector -= near @ (near.T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    return found


def principal_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The variances, falling, and unit vectors of up to ``k`` components that are more than rounding noise."""
    if not covariance.any():
        return np.zeros(0), np.zeros((len(covariance), 0))
    diagonal, off, turn = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, off, min(k, len(diagonal)))
    values = values[values > LEAST_SHARE * np.trace(covariance)]
    return values, turn @ eigenvectors(diagonal, off, values)


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor empty and all of its entries are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    entries = np.floor(SCALE * batch["vector"].flatten().to_numpy(zero_copy_only=False))
    return entries.astype(np.int64).reshape(len(batch), -1) + OFFSET


def _deviations(numbers: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``count * numbers - sums``, exact: in longs where they suffice, else in Python's integers."""
    largest = max(int(np.abs(numbers).max(initial=0)) * count, *map(abs, sums))
    kind = np.int64 if largest < 1 << 62 else object
    return numbers.astype(kind) * count - np.array(sums, kind)


def _centred(numbers: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    return (_deviations(numbers, count, sums) / count).astype(np.float64)


def _products(batches: Iterator[pa.RecordBatch], count: int, sums: list[int], model: object) -> Iterator[pa.RecordBatch]:
    """One task's products of centred vectors, whitened if there is a model, summed by pair of dimensions."""
    total = 0.0
    for batch in batches:
        if len(batch):
            numbers = _numbers(batch)
            vectors = _centred(numbers, count, sums) if model is None else model.value.whitened(numbers)
            total = total + vectors.T @ vectors
    if np.ndim(total):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "product": total[i, j]})


def _covariance(vectors: DataFrame, count: int, sums: list[int], size: int, model: object = None) -> np.ndarray:
    products = vectors.mapInArrow(partial(_products, count=count, sums=sums, model=model), "i int, j int, product double")
    entries = products.groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    matrix = np.zeros((size, size))
    matrix[entries.i, entries.j] = matrix[entries.j, entries.i] = entries["product"] / count
    return matrix


def _projected(batches: Iterator[pa.RecordBatch], model: object) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            numbers = _numbers(batch)
            deviations = _deviations(numbers, model.value.count, model.value.sums)
            if max(abs(int(deviations.max())), abs(int(deviations.min()))) ** 2 * numbers.shape[1] >= 1 << 63:
                deviations = deviations.astype(object)
            squares = [int(d) for d in (deviations**2).sum(axis=1)]
            whitened = model.value.whitened(numbers)
            columns = [batch["id"], pa.array(squares, pa.decimal128(38)), pa.array(list(whitened), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])


def whiten(embeddings: DataFrame, k: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project every vector on the ``k`` strongest components, each scaled to unit variance.

    The result has the id column; ``n``, the number of vectors; ``deviation``, the exact sum of the squares of
    ``n * x - sum(x)`` over the dimensions; the arrays ``whitened`` and ``explained`` (each component's share of all
    variance); and ``identity_error``, the largest entry by which the covariance of all whitened vectors differs from
    the identity.

    Vectors that are NULL, empty, or hold NULL or non-finite entries take no part, nor do those of another dimension
    than most (of equally common ones, the largest counts).  Repeated rows and ids count each time; a NULL id is kept.
    Components without variance are left out, so there may be fewer than ``k``, and none if all vectors are equal.
    An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    vectors = vectors.where(usable(F.col("vector")))
    sizes = vectors.groupBy(F.size("vector").alias("size")).count()
    common = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0] or 0
    vectors = vectors.where(F.size("vector") == common)

    numbers = vectors.select(F.posexplode("vector").alias("i", "x"))
    whole = (F.floor(SCALE * F.col("x")) + OFFSET).cast("decimal(38, 0)")
    sums = numbers.groupBy("i").agg(F.count("x").alias("n"), F.sum(whole).alias("sum")).orderBy("i").collect()
    count, sums = (sums[0].n if sums else 0), [int(r["sum"]) for r in sums]

    covariance = _covariance(vectors, count, sums, common)
    variances, components = principal_components(covariance, k)
    explained = variances / np.trace(covariance) if len(variances) else variances
    model = spark.sparkContext.broadcast(Whitening(count, sums, components, variances, explained))
    again = _covariance(vectors, count, sums, len(variances), model) if len(variances) else np.zeros((0, 0))
    error = float(np.abs(again - np.eye(len(variances))).max(initial=0))

    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, deviation decimal(38, 0), whitened array<double>"
    return vectors.mapInArrow(partial(_projected, model=model), schema).select(
        F.col("id").alias(id_column),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained.tolist()).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The embeddings on their 32 strongest components, one row for each vector and component."""
    whitened = whiten(table(spark, base, "embeddings"))
    return whitened.select(
        "vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "value")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"),
        "identity_error",
    )
