"""Whitening of embeddings: their coordinates along the leading directions of spread, each of unit variance.

Sums and the centred covariance are gathered from all vectors, one small table per task. The covariance, as wide as a
vector, is decomposed at one place: Householder reflections make it tridiagonal, Sturm counts
bisect for its greatest eigenvalues, and inverse iteration finds their vectors, kept at right
angles where eigenvalues lie close together. The components then go to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0**40
ROWS_AT_ONCE = 4096
EPS = np.finfo(float).eps
WHITENED_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, with the unit vectors of the reflections that lead to it."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        v = x / length if length else x
        mirrors.append(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def counts_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value, by the signs of a Sturm sequence."""
    tiny = np.finfo(float).tiny / EPS
    q, below = np.ones(len(at)), np.zeros(len(at), int)
    for d, e in zip(diagonal, np.concatenate([[0.0], beside])):
        q = d - at - e * e / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def greatest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The k greatest eigenvalues, falling, by halving an interval around each until it can't shrink."""
    around = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    wanted = len(diagonal) - 1 - np.arange(k)  # so many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if np.all((middle == low) | (middle == high)):
            return middle
        above = counts_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, at: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve the tridiagonal system shifted by ``at``, exchanging rows for the greater pivot."""
    n, x = len(diagonal), right.copy()
    d, u, uu, low = diagonal - at, np.append(beside, 0.0), np.zeros(n), beside
    for i in range(n - 1):
        below = (low[i], d[i + 1], u[i + 1])
        here = (d[i], u[i], 0.0)
        if abs(below[0]) > abs(here[0]):
            here, below = below, here
            x[i], x[i + 1] = x[i + 1], x[i]
        pivot = here[0] if abs(here[0]) > least else least
        factor = below[0] / pivot
        d[i], u[i], uu[i] = pivot, here[1], here[2]
        d[i + 1], u[i + 1] = below[1] - factor * here[1], below[2] - factor * here[2]
        x[i + 1] -= factor * x[i]
    d[-1] = d[-1] if abs(d[-1]) > least else least
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - (u[i] * x[i + 1] if i + 1 < n else 0) - (uu[i] * x[i + 2] if i + 2 < n else 0)) / d[i]
    return x / np.linalg.norm(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = greatest_eigenvalues(diagonal, beside, k)
    size = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    rng, found = np.random.default_rng(3), np.empty((len(matrix), k))
    begin = 0  # of the eigenvalues that lie close together
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            begin = i
        x = rng.normal(size=len(matrix))
        for _ in range(5):
            for _ in range(2):
                x -= found[:, begin:i] @ (found[:, begin:i].T @ x)
            x = _solve(diagonal, beside, value, x / np.linalg.norm(x), EPS * size)
        for _ in range(2):
            x -= found[:, begin:i] @ (found[:, begin:i].T @ x)
        found[:, i] = x / np.linalg.norm(x)
    for k, v in reversed(list(enumerate(mirrors))):
        found[k + 1 :] -= 2 * np.outer(v, v @ found[k + 1 :])
    return values, found


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer coordinates of some vectors at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            some = batch.slice(at, ROWS_AT_ONCE)
            entries = some.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield some.column("vec_id"), (np.floor(SCALE * entries) + SHIFT).astype("i8").reshape(some.num_rows, -1)


def _added(rows: DataFrame, width: int) -> np.ndarray:
    """Add up arrays with the same ``row``, place by place, and return them as the rows of one matrix."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column("sums").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for row, some in zip(batch.column("row").to_pylist(), values):
                sums[row] = sums.get(row, 0) + some
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))], ["row", "sums"])

    found = rows.repartition("row").mapInArrow(added, rows.schema).toArrow().sort_by("row")
    return np.array(found.column("sums").to_pylist())


def _gathered(vectors: DataFrame, of: str, width: int, change) -> np.ndarray:
    """The sum over all vectors of ``x.T @ x`` or, for ``of="mean"``, of ``x``, where x is what ``change`` makes of them."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, x in _matrices(batches):
            y = change(x)
            total = total + (y.T @ y if of == "products" else y.sum(0, keepdims=True))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist(), pa.list_(pa.float64()))], ["row", "sums"])

    return _added(vectors.mapInArrow(gathered, "row long, sums array<double>"), width)


def whiten(embeddings: DataFrame, scratch: str, components: int = COMPONENTS) -> DataFrame:
    """Whiten all vectors of ``embeddings`` (vec_id, embedding), in steps of 1/64.

    An entry c counts as the integer x = floor(64 c) + 1,000,000. Returns for every vector and component, numbered from 1 by falling variance:
    n (how many vectors there are), deviation (the sum over entries of (n x - S)**2, with S their sums over all vectors; null
    beyond 64 bits), whitened (the centred vector along the component, in standard
    deviations), explained (the component's share of all variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity at most).

    Vectors that are null or empty or hold null or non-finite entries, or any of 2**40 and more, take no part, nor do those shorter than the longest. Repeated rows count each time. Components without
    variance are left out, so that equal vectors, or a single one, give no rows. Other columns are ignored. ``scratch`` is a shared folder.
    """
    spark = embeddings.sparkSession
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN is greater than any number
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(sound & (F.size("vector") > 0))
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    vectors.where(F.size("vector") == width).write.parquet(f"{scratch}/vectors")
    vectors = spark.read.schema("vec_id long, vector array<double>").parquet(f"{scratch}/vectors")

    # Whole sums, exact beyond the precision of a double.
    exact = F.floor(F.get("vector", F.col("i")) * SCALE).cast("decimal(38,0)")
    sums = vectors.select(F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("i"), "vector").groupBy("i").agg(F.sum(exact).alias("total"), F.count("*").alias("n")).collect()
    n = sums[0].n
    totals = [int(r.total) + n * SHIFT for r in sorted(sums)]
    whole = np.array([t // n for t in totals])
    rest = np.array([t % n / n for t in totals])
    centred = lambda x: (x - whole) - rest

    covariance = _gathered(vectors, "products", width, centred) / n
    if not covariance.any():
        return spark.createDataFrame([], WHITENED_SCHEMA)
    values, directions = leading_components((covariance + covariance.T) / 2, min(components, width))
    spread = values > 64 * width * EPS * max(values[0], 0)
    values, directions = values[spread], directions[:, spread]
    explained = values / np.trace(covariance)
    projection = spark.sparkContext.broadcast(directions / np.sqrt(values))
    whitened = lambda x: centred(x) @ projection.value
    mean = _gathered(vectors, "mean", len(values), whitened)[0] / n
    error = float(np.abs(_gathered(vectors, "products", len(values), lambda x: whitened(x) - mean) / n - np.eye(len(values))).max())

    def deviations(x: np.ndarray) -> list[int | None]:
        apart = n * (x - whole) - np.array([t % n for t in totals])
        if float(np.abs(apart).max()) ** 2 * width < 2**62:
            return (apart * apart).sum(1).tolist()
        found = [sum((n * int(a) - t) ** 2 for a, t in zip(row, totals)) for row in x]
        return [d if d < 2**63 else None for d in found]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for ids, x in _matrices(batches):
            columns = [
                pa.array(np.repeat(ids.to_numpy(zero_copy_only=False), k), pa.int64()), pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), len(x))), pa.array(np.full(k * len(x), n)),
                pa.array(deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(whitened(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(k * len(x), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in WHITENED_SCHEMA.split(", ")])

    return vectors.mapInArrow(projected, WHITENED_SCHEMA)
