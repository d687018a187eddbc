"""Whitening embeddings: uncorrelated components of unit variance, strongest first.

Vectors are whole numbers (`fixed_point` makes them from real ones), so that sums and products
come out the same in whatever order tasks finish. The covariance is that of the distinct
vectors. Spark adds it up from one matrix per task; each task first takes off the whole number
nearest to the mean, and the rest, less than a half, is corrected in the end.

The eigenvectors start in single precision and are then refined by matrix products in higher
precision (Ogita and Aishima's iteration). Eigenvalues too close for it to tell apart form a
cluster, whose small matrix is solved by itself.

The driver and every task hold matrices as wide as a vector is long, never rows. Left out are
vectors that are null, that hold entries which are null, not finite or beyond 2**55, and that
differ in length from most. If all vectors are equal, or there are none, there is no component
and the result is empty. Rows that repeat are whitened like any other but count once in the
covariance; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.components import stored
from landfall.sources.tables import read_table

Exact = np.longdouble
SWEEPS = 30


def fixed_point(embeddings: DataFrame, scale: int = 64, origin: int = 1_000_000) -> DataFrame:
    """`vec_id` and `x`, the entries of `embedding` in steps of 1 / `scale`, counted from `origin` below zero."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float(1 << 55)))
    whole = embeddings.filter(usable).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * scale).cast("long") + F.lit(origin).cast("long")).alias("x"))
    usual = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).select("length").first()
    return whole.filter(F.size("x") == (usual[0] if usual else 0))


def _rows(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def summed(vectors: DataFrame, partial, kind: str) -> np.ndarray:
    """Add up the matrix that `partial` makes of each batch of vectors, first in each task, then in Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = partial(_rows(batch.column("x")))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["row", "cells"])

    parts = vectors.select("x").mapInArrow(run, f"row bigint, cells array<{kind}>")
    cells = parts.select("row", F.posexplode("cells").alias("column", "cell")).groupBy("row", "column").agg(F.sum("cell").alias("cell")).toArrow()
    place = [cells[name].to_numpy() for name in ("row", "column")]
    matrix = np.zeros([int(p.max(initial=-1)) + 1 for p in place], cells["cell"].to_numpy().dtype)
    matrix[tuple(place)] = cells["cell"].to_numpy()
    return matrix


def _clusters(values: np.ndarray, reach: float) -> Iterator[np.ndarray]:
    """Runs of at least two values of which each is within `reach` of the next."""
    order = np.argsort(values)
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > reach) + 1):
        if len(run) > 1:
            yield run


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, correct to double precision."""
    size = float(np.abs(matrix).max(initial=0)) or 1.0
    matrix = matrix.astype(Exact) / Exact(size)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(Exact)
    one = np.eye(len(matrix), dtype=Exact)
    for _ in range(SWEEPS):
        lack = one - vectors.T @ vectors
        turned = vectors.T @ matrix @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(lack))
        aside = turned - np.diag(np.diag(turned))
        reach = 2 * (np.sqrt((aside**2).sum()) + np.sqrt((lack**2).sum()))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > reach
        step = np.where(apart, (turned + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
        vectors = vectors + vectors @ step
        for run in _clusters(values, reach):
            basis = vectors[:, run]
            small = basis.T @ matrix @ basis - values[run].mean() * (basis.T @ basis)
            vectors[:, run] = basis @ np.linalg.eigh(((small + small.T) / 2).astype(np.float64))[1].astype(Exact)
        if np.abs(step).max(initial=0) < 1e-17 or reach < 1e-17:
            break
    vectors /= np.sqrt((vectors**2).sum(axis=0))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(np.float64), vectors[:, order].astype(np.float64)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row for each vector and component, for rows of `vec_id` and `x` as `fixed_point` returns them.

    `whitened` is the component's value, `explained` its share of the whole variance. `n` distinct vectors were
    fitted, and `deviation` is the squared distance from their mean times n squared, null if a long can't hold it.
    `identity_error` is how far the covariance of the whitened distinct vectors is from the identity at most.
    """
    different = stored(vectors.select("x").distinct(), "distinct-vectors")
    sums = summed(different, lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]), "bigint")
    if not sums.size:
        sums = np.zeros((2, 0), np.int64)
    total, n = sums[0], int(sums[1].max(initial=0))
    middle = np.array([(2 * int(s) + n) // (2 * n) for s in total], np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(total, middle)], np.int64)
    shift = rest / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(np.float64)
        return centred.T @ centred

    covariance = (summed(different, products, "double").astype(Exact) / max(n, 1) - np.outer(rest, rest).astype(Exact) / Exact(max(n, 1)) ** 2
                  if len(total) else np.zeros((0, 0), Exact))
    values, directions = eigenpairs(covariance)
    real = values > len(values) * np.finfo(np.float64).eps * values.max(initial=0)
    values, directions = values[real][:components], directions[:, real][:, :components]
    scaled = directions / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - shift) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        found = project(x)
        return np.vstack([found.T @ found, found.sum(axis=0)])

    found = summed(different, moments, "double") / max(n, 1) if len(values) else np.zeros((1, 0))
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max(initial=0))
    explained = values / float(np.trace(covariance)) if len(values) else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(values):
                continue
            x = _rows(batch.column("x"))
            away = n * (x - middle).astype(np.float64) - rest
            fits = (away**2).sum(axis=1) < 9e18
            exact = np.where(fits[:, None], x - middle, 0) * n - np.where(fits[:, None], rest, 0)
            deviation = pa.array((exact**2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), len(values))
            nth = np.tile(np.arange(len(values)), len(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array((nth + 1).astype(np.int32)), pa.array(np.full(len(each), n)),
                 deviation.take(pa.array(each)), pa.array(project(x).ravel()), pa.array(explained[nth]), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(
        run, f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whiten(fixed_point(read_table(spark, folder, "embeddings")))
