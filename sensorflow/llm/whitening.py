"""Whitening of embeddings by shifted Cholesky QR.

A pass over the centred rows adds up their products (Gram matrix); its Cholesky factor R makes them nearly
orthogonal by a triangular solve. The first pass adds a small shift, so that the factor exists however close to
dependent the columns are, and two more passes repair what that costs. The product of the factors has the singular
values of the whole table, so a decomposition of that small matrix gives the components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import cut_lineage

from .vectors import matrix, usable

PASSES = 3
EPS = np.finfo(np.float64).eps


def _summed(rows: DataFrame, of, kind: str) -> np.ndarray:
    """The sum over all rows of the array that ``of`` makes from a matrix of them; added up in tasks first."""

    def part(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = of(matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    found = rows.select("x").mapInArrow(part, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()
    return found.column("value").to_numpy()


def solve(values: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``Q`` with ``Q @ upper = values``, column by column."""
    out = np.empty_like(values)
    for j in range(len(upper)):
        out[:, j] = (values[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def factor(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor of ``gram``, shifted if asked for or if there is none otherwise."""
    d = len(gram)
    shift = 11 * (rows * d + d * (d + 1)) * EPS * np.trace(gram) if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(d)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, 10 * d * EPS * np.trace(gram))


class Whitening:
    """What whitens a vector: ``n`` and ``sums`` of the distinct rows, unit ``axes`` and their ``variances``, by
    falling variance, and the ``total`` variance. Axes without variance are left out."""

    def __init__(self, rows: DataFrame, n: int):
        self.n, self.sums = n, _summed(rows, lambda x: x.sum(0), "long")
        mean, d = self.sums / n, len(self.sums)
        whole = []
        for step in range(PASSES):

            def gram(x, done=tuple(whole)):
                x = x - mean
                for upper in done:
                    x = solve(x, upper)
                return x.T @ x

            own = _summed(rows, gram, "double").reshape(d, d)
            if not np.trace(own) > 0:
                break
            whole.append(factor(own, n, step == 0))
        product = np.eye(d) if whole else np.zeros((d, d))
        for upper in whole:
            product = upper @ product
        _, lengths, axes = np.linalg.svd(product)
        variances = lengths**2 / n
        kept = variances > 1e-14 * variances[0]
        self.total, self.variances, self.axes = variances.sum(), variances[kept], axes[kept]
        self.axes *= np.sign(self.axes[np.arange(len(self.axes)), np.abs(self.axes).argmax(1)])[:, None]

    def apply(self, x: np.ndarray, k: int) -> np.ndarray:
        """The first ``k`` whitened coordinates of each row."""
        return (x - self.sums / self.n) @ self.axes[:k].T / np.sqrt(self.variances[:k])

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The exact sum of ``(n x - sums)**2`` for each row; null where it exceeds 64 bits."""
        if ((self.n * np.abs(x).max(initial=0) + np.abs(self.sums).max()) ** 2.0) * x.shape[1] < 2.0**62:
            return pa.array(((self.n * x - self.sums) ** 2).sum(1))
        exact = [sum((self.n * a - s) ** 2 for a, s in zip(row, self.sums.tolist())) for row in x.tolist()]
        return pa.array([e if e < 1 << 63 else None for e in exact], pa.int64())


def whiten(vectors: DataFrame, k: int = 4, scale: int = 256, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The first ``k`` whitened coordinates of every row of ``vectors (<key>, <column>)``.

    Vectors are rounded down to multiples of ``1 / scale``, as whole numbers. Means, components and variances are
    those of the distinct ones, so copies weigh nothing. Returns one row a vector and component: ``vec_id``,
    ``component`` from 1, the number ``n`` of distinct vectors, ``deviation`` (see ``Whitening``), ``whitened``, the
    share ``explained`` of the variance and ``identity_error``, the largest departure of the whitened covariance from
    the identity. Vectors that are null, hold null or non-finite numbers or have another length are left out.
    Repeated rows stay, each with its result. There are fewer components where vectors vary in fewer directions, and
    no rows where all are equal or the table is empty. Other columns are left out.
    """
    spark: SparkSession = vectors.sparkSession
    whole = F.transform(column, lambda v: F.floor(v.cast("double") * F.lit(float(scale))).cast("long"))
    rows = usable(vectors.select(F.col(key).alias("vec_id"), column), column).select("vec_id", whole.alias("x"))
    known = cut_lineage(spark, rows.select("x").distinct(), "distinct-vectors")
    n = known.count()
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return spark.createDataFrame([], schema)
    model = Whitening(known, n)
    k = min(k, len(model.axes))
    if not k:
        return spark.createDataFrame([], schema)
    spread = _summed(known, lambda x: (lambda w: w.T @ w)(model.apply(x, k)), "double").reshape(k, k) / n
    error = float(np.abs(spread - np.eye(k)).max())
    share = model.variances[:k] / model.total

    def of(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            at, m = pa.array(np.repeat(np.arange(len(x)), k)), len(x)
            columns = [batch.column("vec_id").take(at), np.tile(np.arange(1, k + 1, dtype=np.int32), m), np.full(m * k, n), model.deviation(x).take(at)]
            columns += [model.apply(x, k).ravel(), np.tile(share, m), np.full(m * k, error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(of, schema)
