"""Whiten embeddings: turn them to their principal axes and give each axis variance 1.

Entries are kept as whole numbers (64ths, moved by an offset), so sums over any number of
rows are exact and every row is centred without rounding before it is multiplied.  The
covariance is never built: each multiplication by it is one pass over the vectors, in which
every task adds up its own rows and Spark adds up the tasks.  Only arrays of the size of a
few vectors reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.documents import saved
from pricecast.llm.eigenpairs import leading_eigenpairs

STEPS_PER_UNIT, OFFSET = 64, 1_000_000
COMPONENTS = 32
NO_VARIANCE = 1e-12  # of the largest eigenvalue; an axis below it has no spread to scale
ROWS_AT_ONCE = 4096
_LONG = float(1 << 63)


@dataclass
class Centre:
    """Number of vectors and the exact sum of each of their entries."""

    n: int
    sums: np.ndarray

    def scaled(self, batch: pa.RecordBatch) -> np.ndarray:
        """n times the centred vectors of a batch, as whole numbers."""
        x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, len(self.sums))
        near = self.sums // self.n
        return (x - near) * self.n - (self.sums - near * self.n)


def whole_number_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, x): the usable vectors with their entries as whole numbers."""
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("c"))
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = rows.where(F.col("c").isNotNull() & (F.size("c") > 0) & F.forall("c", finite))
    usual = rows.groupBy(F.size("c").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    x = F.transform("c", lambda c: F.floor(c * STEPS_PER_UNIT) + F.lit(OFFSET).cast("long"))
    return saved(rows.where(F.size("c") == (usual["size"] if usual else 0)).select("vec_id", x.alias("x")), "vectors")


def centre_of(vectors: DataFrame) -> Centre | None:
    """Exact sums over all vectors; None if there are none."""
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("pos").toArrow()
    return Centre(sums["n"][0].as_py(), sums["sum"].to_numpy()) if sums.num_rows else None


def _mean_product(vectors: DataFrame, centre: Centre, parts: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], shape: tuple[int, int]) -> np.ndarray:
    """Mean over all vectors of the product of two ``parts`` of each centred vector."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                left, right = parts(centre.scaled(batch.slice(low, ROWS_AT_ONCE)) / centre.n)
                total += left.T @ right
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(add_up, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total / centre.n


def whiten(vectors: DataFrame, count: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for each vector and principal component, the component of largest variance first.

    ``vec_id``, ``component`` (from 1), ``n`` vectors in all, ``deviation`` (sum of the squares
    of n times the centred entries, exact; null if it exceeds a long), ``whitened`` (the
    coordinate), ``explained`` (the component's share of the variance) and ``identity_error``
    (the largest difference between the covariance of the coordinates and the identity).

    Vectors that are null, empty, or hold a null, NaN or infinite entry are left out, and so
    are vectors of another length than most.  Repeated vectors count each time.  A component
    without variance has no coordinate and no rows, so vectors that are all equal give an
    empty result, as an empty table does.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    x = whole_number_vectors(vectors, id_column, vector_column)
    centre = centre_of(x)
    if centre is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dim = len(centre.sums)
    variance, axes = leading_eigenpairs(lambda t: _mean_product(x, centre, lambda c: (c, c @ t), (dim, t.shape[1])), dim, count)
    trace = float(_mean_product(x, centre, lambda c: (c.ravel()[:, None], c.ravel()[:, None]), (1, 1))[0, 0])
    spread = variance > NO_VARIANCE * max(float(variance[0]), 0.0)
    axes, explained = axes[:, spread] / np.sqrt(variance[spread]), variance[spread] / (trace or 1.0)
    k = len(explained)
    error = float(np.abs(_mean_product(x, centre, lambda c: (c @ axes, c @ axes), (k, k)) - np.eye(k)).max()) if k else 0.0

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(low, ROWS_AT_ONCE)
                scaled, m = centre.scaled(batch), batch.num_rows
                large = (scaled.astype(float) ** 2).sum(1) >= 0.999 * _LONG
                columns = [
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, centre.n)), pa.array(np.repeat((scaled * scaled).sum(1), k), mask=np.repeat(large, k)),
                    pa.array((scaled / centre.n @ axes).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return x.mapInArrow(project, schema)
