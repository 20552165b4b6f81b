"""Whitening of embeddings by shifted Cholesky QR.

Entries are put on a fixed grid first, so equal vectors are equal to the last bit and means are
exact. The centred rows are then orthogonalised without ever being gathered: each pass adds up their
Gram matrix over all tasks, factors it, and the next pass solves the rows against that factor. The
first pass shifts the matrix, so rounding cannot break the factorisation, and two more passes undo the
shift. The product of the factors has the singular values and directions of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.sources.tables import table_path

STEPS, OFFSET = 64, 1_000_000  # grid steps of a unit, and what is added to a grid value
GRID_LIMIT = 1 << 30  # entries off the grid by more steps count as not finite
PASSES = 3
SHIFT = 1e-10  # of the trace
LANES = 32  # rows in which sums reach the driver
RANK = 1e-9  # directions with less than this part of the largest deviation have none

RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


class Whitening(NamedTuple):
    """Components of ``n`` distinct vectors with exact ``sums``, as columns scaled to unit variance."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` of the usable rows of ``vectors(vec_id, embedding)``, ``x`` their grid values.

    Null vectors and those with a null or non-finite entry are left out, and so are those that do not
    have the most common length.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < GRID_LIMIT / STEPS))
    rows = vectors.select("vec_id", value.alias("embedding")).where(F.coalesce(usable, F.lit(False)))
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1)
    size = next((row.size for row in lengths.select("size").collect()), 0)
    x = F.transform("embedding", lambda c: (F.floor(c * STEPS) + OFFSET).cast("long"))
    return rows.where((F.size("embedding") == size) & (F.size("embedding") > 0)).select("vec_id", x.alias("x"))


def _matrix(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray | None:
    """The sum of ``measure(x)`` over all batches of ``rows(x)``; None for an empty table.

    Every task adds up its own rows, and the sums of many tasks are added up again on the cluster, so
    the driver gets ``LANES`` rows at most.
    """

    def added(parts: Iterator[np.ndarray], lane: int) -> Iterator[pa.RecordBatch]:
        found = None
        for part in parts:
            found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_pydict({"lane": pa.array([lane], pa.int32()), "part": [found.tobytes()]})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added((measure(_matrix(b)) for b in batches if b.num_rows), TaskContext.get().partitionId() % LANES)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added((np.frombuffer(part, dtype) for b in batches for part in b.column("part").to_pylist()), 0)

    schema = "lane int, part binary"
    sums = rows.select("x").mapInArrow(first, schema).repartition(LANES, "lane").mapInArrow(again, schema).collect()
    return sum(np.frombuffer(row.part, dtype) for row in sums) if sums else None


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less its mean. The whole part of the mean is taken off first, so nothing is rounded twice."""
    return (x - sums // n) - sums % n / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of ``(n * x - sums) ** 2`` of each row; None beyond 63 bits."""
    whole, rest = sums // n, sums % n
    fits = (((x - whole) * float(n) - rest) ** 2).sum(1) < 2.0**62
    exact = ((np.where(fits[:, None], x - whole, 0) * n - rest) ** 2).sum(1)
    return [value if fit else None for value, fit in zip(exact.tolist(), fits.tolist(), strict=True)]


def fit(x: DataFrame, components: int) -> Whitening | None:
    """Whitening of the distinct vectors of ``x(x)``; None if they do not differ."""
    distinct = x.select("x").distinct().checkpoint()
    counted = total(distinct, lambda x: np.append(x.sum(0), len(x)), np.int64)
    if counted is None:
        return None
    n, sums = int(counted[-1]), counted[:-1]
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = centred(x, n, sums).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return (rows @ rows.T).ravel()

    variance = 0.0
    for step in range(PASSES):
        products = total(distinct, gram, np.float64).reshape(sums.size, -1)
        if step == 0:
            variance = products.trace() / n
        if not variance:
            return None
        factors.append(_factor(products, shifted=step == 0))
    product = np.eye(sums.size)
    for factor in factors:
        product = factor @ product
    _, deviation, directions = np.linalg.svd(product)
    kept = min(components, int((deviation > RANK * deviation[0]).sum()))
    values = deviation[:kept] ** 2 / n
    scaled = directions[:kept].T / np.sqrt(values)

    def covariance(x: np.ndarray) -> np.ndarray:
        rows = centred(x, n, sums) @ scaled
        return (rows.T @ rows).ravel()

    identity = total(distinct, covariance, np.float64).reshape(kept, kept) / n
    return Whitening(n, sums, scaled, values / variance, float(np.abs(identity - np.eye(kept)).max()))


def _factor(products: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor; a matrix of lower rank is always shifted."""
    shift = SHIFT * products.trace() * np.eye(len(products))
    if not shifted:
        try:
            return np.linalg.cholesky(products).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(products + shift).T


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened values of ``vectors(vec_id, embedding)``, a row for each vector and component.

    Components are numbered by falling variance. Each distinct vector counts once in the fit, however
    often it occurs, and every row gets its values, also where a vec_id is null or repeated. Rows left
    out are those that ``on_grid`` names. There are fewer components if the vectors span fewer
    directions, and no rows if all vectors are equal. ``deviation`` is null where it exceeds 63 bits.
    """
    x = on_grid(vectors)
    model = fit(x, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    n, sums, scaled, explained, identity_error = model
    count = len(explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, values = batch.num_rows, _matrix(batch)
                ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), count)))
                off = pa.array(deviations(values, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(rows), count)))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                        pa.array(np.full(rows * count, n)),
                        off,
                        pa.array((centred(values, n, sums) @ scaled).ravel()),
                        pa.array(np.tile(explained, rows)),
                        pa.array(np.full(rows * count, identity_error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return x.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, RESULT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table in its 16 strongest whitened components."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
