"""Principal components of embeddings, scaled to unit variance.

Entries are first rounded to whole steps, so equal vectors are found exactly and
all sums are exact integers.  The fit uses each distinct vector once.  Every
partition reduces its centred rows to a small triangle by blockwise QR; the
triangles are rows again and are reduced in the same way, in fewer tasks, until
one is left.  Its singular values and right vectors (see ``bidiagonal``) are those
of all rows, so no covariance matrix is formed and small components stay exact.

Only sums per dimension, one triangle and the components reach the driver; their
size depends on the number of dimensions alone.

Defined results for odd input: vectors that are null or empty, or hold a null or
non-finite entry, are dropped; so are vectors of another length than most (of equally
frequent lengths, the largest counts).  Directions without variance are no
components: equal vectors only, or an empty table, give no rows.  Repeated rows are
fitted once and returned each.  ``deviation`` is null where it exceeds a long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuspark.llm.bidiagonal import principal_axes
from occuspark.session import new_work_dir

STEPS = 64  # per unit of an entry
OFFSET = 1_000_000  # keeps steps positive
COMPONENTS = 16
MERGE_TASKS = 16
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` distinct vectors with the sums ``total``; one column of ``axes`` per component."""

    n: int
    total: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    axes: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``steps`` less the mean; the difference is taken between integers."""
        return (self.n * steps - self.total) / self.n

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.axes / np.sqrt(self.variances)


def whole_steps(vector: Column) -> Column:
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS) + OFFSET)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """``steps`` of the complete finite vectors that have the usual length."""
    def finite(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))
    entries = F.col(column).cast("array<double>")
    whole = vectors.filter(F.coalesce(F.forall(entries, finite), F.lit(False)) & (F.size(column) > 0))
    length = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.filter(F.size(column) == (length["length"] if length else 0)).withColumn("steps", whole_steps(F.col(column)))


def matrices(frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The vectors of Arrow batches as matrices of at most ``BLOCK_ROWS`` rows."""
    for frame in frames:
        for start in range(0, len(frame), BLOCK_ROWS):
            yield np.stack(frame["steps"].iloc[start:start + BLOCK_ROWS].to_list())


def _sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    count, total = 0, 0
    for steps in matrices(frames):
        count, total = count + len(steps), total + steps.sum(axis=0)
    if count:
        yield pd.DataFrame({"dimension": range(len(total)), "n": count, "total": total})


def _triangle(blocks: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
    """QR of all rows, a block at a time: the triangle so far stands above the next block."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
    if r is not None:
        yield pd.DataFrame({"steps": list(r)})


def _gram(frames: Iterator[pd.DataFrame], fit: Whitening) -> Iterator[pd.DataFrame]:
    """Sums of the products of every two whitened components."""
    products = sum((white.T @ white for white in map(fit.apply, matrices(frames))), np.zeros((len(fit.variances),) * 2))
    yield pd.DataFrame({"place": range(products.size), "product": products.ravel()})


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the ``steps`` of a table without repeated vectors; None when nothing varies."""
    sums = distinct.mapInPandas(_sums, "dimension int, n bigint, total bigint").groupBy("dimension").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    if not sums or sums[0]["n"] < 2:
        return None
    n, total = sums[0]["n"], np.array([row["total"] for row in sums])
    start = Whitening(n, total, np.ones(0), np.ones(0), np.zeros((len(total), 0)))
    rows = distinct.mapInPandas(lambda frames: _triangle(map(start.centred, matrices(frames))), "steps array<double>")
    for tasks in (MERGE_TASKS, 1):
        rows = rows.repartition(tasks).mapInPandas(lambda frames: _triangle(matrices(frames)), "steps array<double>")
    r = np.zeros((len(total), len(total)))
    for i, row in enumerate(rows.collect()):  # fewer rows than dimensions when there are few vectors
        r[i] = row["steps"]
    if not r.any():
        return None
    squares, axes = principal_axes(r, components)
    return Whitening(n, total, squares / n, squares / (r ** 2).sum(), axes)


def identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """Largest entry of the whitened covariance less the identity, over the fitted vectors."""
    sums = distinct.mapInPandas(lambda frames: _gram(frames, fit), "place int, product double") \
        .groupBy("place").agg(F.sum("product").alias("product")).orderBy("place").collect()
    size = len(fit.variances)
    covariance = np.array([row["product"] for row in sums]).reshape(size, size) / fit.n
    return float(np.abs(covariance - np.eye(size)).max())


def deviations(steps: np.ndarray, fit: Whitening) -> pd.Series:
    """Exact sums of ``(n * x - S) ** 2``; null where the sum exceeds a long."""
    parts = fit.n * steps - fit.total
    fits = (parts.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
    return pd.Series((np.where(fits[:, None], parts, 0) ** 2).sum(axis=1), dtype="Int64").where(fits)


def _components(frames: Iterator[pd.DataFrame], fit: Whitening, error: float) -> Iterator[pd.DataFrame]:
    size = len(fit.variances)
    for frame in frames:
        for start in range(0, len(frame), BLOCK_ROWS):
            part = frame.iloc[start:start + BLOCK_ROWS]
            steps = np.stack(part["steps"].to_list())
            yield pd.DataFrame({
                "vec_id": part["vec_id"].repeat(size).to_numpy(), "component": np.tile(np.arange(1, size + 1), len(part)),
                "n": fit.n, "deviation": deviations(steps, fit).repeat(size).array, "whitened": fit.apply(steps).ravel(),
                "explained": np.tile(fit.explained, len(part)), "identity_error": error})


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance."""
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType
    rows = usable(vectors.select(F.col("vec_id").cast("string"), column), column).select("vec_id", "steps")
    path = f"{new_work_dir(spark, 'whitening')}/distinct"
    rows.select("steps").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    fit = fit_whitening(distinct, components)
    schema = "vec_id string, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fit is None:
        white = spark.createDataFrame([], schema)
    else:
        error = identity_error(distinct, fit)
        white = rows.mapInPandas(lambda frames: _components(frames, fit, error), schema)
    return white.withColumn("vec_id", F.col("vec_id").cast(id_type))
