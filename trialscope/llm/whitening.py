"""Whitening embeddings with an exact covariance.

Entries are scaled to whole numbers, so that sums and products don't depend on
the order in which tasks finish. Each task shifts every dimension to start at 0
and packs bit ``b`` of a dimension, over all its rows, into 64-bit words. The
product sum of two dimensions is then a sum over pairs of such bit planes: the
bits that both have set, counted, times their place values. The sums of all tasks
are centred as whole numbers before the eigenvectors are taken, so no precision
is lost to large means.

Only one row per pair of dimensions reaches the driver, however many vectors
there are.

Defined results: vectors that are null or hold null, NaN or infinite entries are
dropped. Repeated vectors count once in the covariance, and each of their rows is
whitened. Where lengths differ, vectors that don't have the commonest length are
dropped (of equally common ones the greatest stays). A component without variance
has no whitened values (null). A ``deviation`` beyond 64 bits is null. No vectors, no rows. Other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import stored

SCALE = 256
COMPONENTS = 4
# Eigenvalues below this share of the largest are rounding errors.
NO_VARIANCE = 1e-12
_WORD = 1 << 64


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``id_column, x``: each usable vector as whole numbers, ``floor(scale * entry)``."""
    entries = F.col(column).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(usable).select(id_column, F.transform(entries, lambda c: F.floor(c * F.lit(float(scale)))).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def product_sums(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of 64-bit whole numbers, exact, as Python integers."""
    rows, dims = x.shape
    low = x.min(0)
    shifted = x.view(np.uint64) - low.view(np.uint64)
    widths = np.array([int(top).bit_length() for top in shifted.max(0)])
    dim = np.repeat(np.arange(dims), widths)
    starts = np.cumsum(widths) - widths
    bit = (np.arange(len(dim)) - starts[dim]).astype(np.uint64)
    planes = np.zeros((len(dim), -(-rows // 64) * 8), np.uint8)
    for at, (own, place) in enumerate(zip(dim, bit, strict=True)):
        packed = np.packbits(((shifted[:, own] >> place) & np.uint64(1)).astype(np.uint8))
        planes[at, : len(packed)] = packed
    planes = planes.view(np.uint64)

    # Plain 64-bit sums where they can't overflow, Python integers where they could.
    kind = np.int64 if 2 * widths.max(initial=0) + rows.bit_length() < 63 else object
    value = np.array([1 << int(place) for place in bit], kind)
    filled = np.flatnonzero(widths)
    products = np.zeros((dims, dims), object)
    for nth, own in enumerate(filled):
        first, later = starts[own], filled[nth:]
        total = np.zeros(len(later), kind)
        for at in range(first, first + widths[own]):
            both = np.bitwise_count(planes[at] & planes[first:]).sum(1, dtype=np.int64).astype(kind)
            total += value[at] * np.add.reduceat(both * value[first:], starts[later] - first)
        products[own, later] = products[later, own] = total.astype(object)

    sums = np.zeros(dims, object)
    if len(filled):
        sums[filled] = np.add.reduceat(np.bitwise_count(planes).sum(1, dtype=np.int64).astype(kind) * value, starts[filled]).astype(object)
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums per dimension and product sums of all vectors ``x``, as Python integers."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                # A column of ones brings the count and the sums along.
                total = total + product_sums(np.column_stack([np.ones(len(x), np.int64), x]))
        if isinstance(total, np.ndarray):
            one, other = np.triu_indices(len(total))
            halves = [divmod(int(value), _WORD) for value in total[one, other]]
            high, low = (pa.array([Decimal(half[k]) for half in halves], pa.decimal128(38, 0)) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(one, pa.int32()), pa.array(other, pa.int32()), high, low], names=["one", "other", "high", "low"]
            )

    parts = vectors.select("x").mapInArrow(add_up, "one int, other int, high decimal(38,0), low decimal(38,0)")
    rows = parts.groupBy("one", "other").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    dims = 1 + max((row["one"] for row in rows), default=0)
    total = np.zeros((dims, dims), object)
    for row in rows:
        total[row["one"], row["other"]] = total[row["other"], row["one"]] = int(row["high"]) * _WORD + int(row["low"])
    return total[0, 0], total[0, 1:], total[1:, 1:]


@dataclass
class Whitening:
    """What whitens a vector: the mean as sums over ``n``, and unit eigenvectors (columns) by falling eigenvalue."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
        """Learn from vectors ``x``, each given once."""
        n, sums, products = scatter(vectors)
        if not n:
            return cls(0, sums, np.empty((0, 0)), np.empty(0), 0.0)
        covariance = (n * products - np.outer(sums, sums)).astype(float) / float(n * n)
        variances, directions = np.linalg.eigh(covariance)
        chosen = np.argsort(-variances, kind="stable")[:components]
        return cls(n, sums, directions[:, chosen], np.maximum(variances[chosen], 0), float(np.trace(covariance)))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of ``n * x`` from the sums; None beyond 64 bits."""
        reach = self.n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if reach * reach * x.shape[1] < 1 << 63 else object
        squares = ((self.n * x.astype(kind) - self.sums.astype(kind)) ** 2).sum(1)
        return [value if value < 1 << 63 else None for value in squares.tolist()]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Centred vectors projected on the components, each with variance 1; NaN without variance."""
        mean = np.array([total / self.n for total in self.sums], float)
        spread = np.where(self.variances > NO_VARIANCE * self.variances.max(initial=0), self.variances, np.nan)
        return (x - mean) @ self.directions / np.sqrt(spread)


def _whitened(vectors: DataFrame, whitening: Whitening, carry: list[str]) -> DataFrame:
    """``vectors`` (``x``) with ``deviation`` and the array ``whitened``."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(len(carry)))
                values = whitening.whiten(x)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel(), from_pandas=True)
                )
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(carry)], pa.array(whitening.deviations(x), pa.int64()), lists],
                    names=[*carry, "deviation", "whitened"],
                )

    kept = "".join(f"`{name}` {vectors.schema[name].dataType.simpleString()}, " for name in carry)
    return vectors.select(*carry, "x").mapInArrow(project, f"{kept}deviation long, whitened array<double>")


def _identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of ``whitened`` is from the identity, at most."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return None
    found = whitened.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True) if value is not None), default=None)


def whiten_vectors(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Every usable vector in whitened components, one row per component, from 1 by falling variance.

    Columns: the id, ``component``, ``n`` (distinct vectors), ``deviation`` (sum of
    ``(n * x - sums)^2``), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (largest deviation of the whitened covariance from the identity).
    """
    whole = whole_vectors(vectors, id_column, column)
    distinct = stored(whole.select("x").distinct())
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usual = F.size("x") == (length["length"] if length else 0)
    whitening = Whitening.fit(distinct.where(usual), components)
    error = _identity_error(_whitened(distinct.where(usual), whitening, []), len(whitening.variances))
    total = whitening.total_variance
    shares = [float(value / total) if total > 0 else None for value in whitening.variances]
    share = F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at"))
    return (
        _whitened(whole.where(usual), whitening, [id_column])
        .select(id_column, "deviation", F.posexplode("whitened").alias("at", "value"))
        .select(
            id_column,
            (F.col("at") + 1).alias("component"),
            F.lit(whitening.n).cast("long").alias("n"),
            "deviation",
            F.col("value").alias("whitened"),
            share.alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table in its four strongest whitened components."""
    return whiten_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
