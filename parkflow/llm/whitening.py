"""Whitening embeddings: principal components of equal variance and without correlation.

Vectors are taken in steps of 1/256, so their sums are exact, and each distinct vector counts once. Spark adds
up the covariance. Its eigenvectors come from single precision and are then corrected in double precision by
the iteration of Ogita and Aishima, which needs matrix products alone. Where eigenvalues lie so close together
that single precision can't tell their vectors apart, a small problem within their common subspace does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import keep, read_table, rows_of

STEPS = 256
COMPONENTS = 4
#: Rounds of the iteration; each squares the error, so from single precision two or three are enough.
ROUNDS = 8
#: Eigenvalues closer than this share of the largest are always told apart within their common subspace.
CLOSE = 1e-10


def refine(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Eigenvectors of a symmetric matrix to double precision, from approximate ones (as columns)."""
    size = np.linalg.norm(matrix, 2)
    for _ in range(ROUNDS):
        lack = np.eye(len(matrix)) - vectors.T @ vectors
        inner = vectors.T @ matrix @ vectors
        inner = (inner + inner.T) / 2  # else rounding errors over small gaps make the vectors oblique
        values = np.diag(inner) / (1 - np.diag(lack))
        near = 2 * (np.linalg.norm(inner - np.diag(values), 2) + size * np.linalg.norm(lack, 2))
        near = max(near, CLOSE * size)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (inner + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
        vectors = vectors + vectors @ change
        order = np.argsort(values)
        vectors, values = vectors[:, order], values[order]
        for cluster in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > near) + 1):
            if len(cluster) > 1:
                basis = np.linalg.qr(vectors[:, cluster])[0]
                inner = basis.T @ (matrix @ basis - basis * values[cluster].mean())  # what they differ by
                vectors[:, cluster] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
        if np.abs(change).max() < 1e-15:
            break
    return vectors


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as rows."""
    scale = np.abs(covariance).max() or 1.0
    scaled = covariance / scale
    vectors = refine(scaled, np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64))
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors.T[order]


def step_vectors(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """vec_id, dims and x: the components in whole steps. Vectors that are null or empty, or hold null, non-finite or (beyond a long) too large ones, go."""
    number = lambda c: c.cast("double") * steps
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(number(c)) < 2.0**63, F.lit(False)))
    kept = vectors.select("vec_id", "embedding").filter(usable & (F.size("embedding") > 0))
    return kept.select("vec_id", F.size("embedding").alias("dims"), F.transform("embedding", lambda c: F.floor(number(c))).alias("x"))


def _sums(distinct: DataFrame) -> DataFrame:
    """dims, n and s: per number of dimensions, how many vectors there are and their exact sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, x in _by_dims(batches):
            # Two halves, as the sum of large components may not fit a long.
            yield pa.RecordBatch.from_pydict({"dims": [dims], "n": [len(x)], "high": [(x >> 32).sum(axis=0)], "low": [(x & 0xFFFFFFFF).sum(axis=0)]},
                                             pa.schema([("dims", pa.int32()), ("n", pa.int64()), ("high", pa.list_(pa.int64())), ("low", pa.list_(pa.int64()))]))

    parts = distinct.select("dims", "x").mapInArrow(run, "dims int, n long, high array<long>, low array<long>")
    each = parts.select("dims", "n", F.posexplode(F.arrays_zip("high", "low")).alias("i", "s"))
    whole = F.sum("s.high").cast("decimal(38,0)") * 2**32 + F.sum("s.low")
    sums = each.groupBy("dims", "i").agg(F.sum("n").alias("n"), whole.cast("decimal(38,0)").alias("s"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("i", "s"))), lambda x: x["s"])
    return sums.groupBy("dims").agg(F.first("n").alias("n"), ordered.alias("s"))


def _by_dims(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in rows_of(batches, 5000):
        dims = batch.column("dims").to_numpy()
        for d in np.unique(dims):
            same = batch.filter(pa.array(dims == d))
            yield int(d), same.column("x").flatten().to_numpy().reshape(same.num_rows, d)


def _covariances(distinct: DataFrame, means: DataFrame) -> DataFrame:
    """dims, i and row: the rows of each covariance, centred before multiplying."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in rows_of(batches, 2000):
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                same = batch.filter(pa.array(dims == d))
                x, mean = (same.column(c).flatten().to_numpy().reshape(same.num_rows, d) for c in ("x", "mean"))
                totals[d] = totals.get(d, 0) + (x - mean).T @ (x - mean)
        for d, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(d, d, np.int32)), pa.array(np.arange(d, dtype=np.int32)), pa.array(list(total))], ["dims", "i", "row"])

    parts = distinct.join(means.select("dims", "mean"), "dims").select("dims", "x", "mean").mapInArrow(run, "dims int, i int, row array<double>")
    cells = parts.select("dims", "i", F.posexplode("row").alias("j", "v")).groupBy("dims", "i", "j").agg(F.sum("v").alias("v"))
    return cells.groupBy("dims", "i").agg(F.transform(F.array_sort(F.collect_list(F.struct("j", "v"))), lambda x: x["v"]).alias("row"))


def fit(distinct: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitening of distinct vectors (dims, x), one row per number of dimensions.

    Returns dims, n, s (exact sums), mean, and axes: value, vector and explained (share of all variance) of each component.
    Components without variance can't be scaled and are left out.
    """
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("i")
        total = np.stack(rows.row)
        values, vectors = principal_components((total + total.T) / 2 / rows.n.iloc[0])
        some = [i for i in range(min(components, len(values))) if values[i] > 1e-12 * values[0] > 0]
        axes = [{"value": values[i], "vector": vectors[i], "explained": values[i] / values.sum()} for i in some]
        return pd.DataFrame({"dims": [rows.dims.iloc[0]], "axes": [axes]})

    sums = keep(_sums(distinct), "vector_sums").withColumn("mean", F.transform("s", lambda v: v.cast("double") / F.col("n")))
    solved = _covariances(distinct, sums).join(sums.select("dims", "n"), "dims").groupBy("dims").applyInPandas(
        solve, "dims int, axes array<struct<value:double,vector:array<double>,explained:double>>")
    return keep(sums.join(solved, "dims"), "whitening")


def _dot(x: Column, mean: Column, vector: Column) -> Column:
    return F.aggregate(F.zip_with(F.zip_with(x, mean, lambda a, m: a - m), vector, lambda a, v: a * v), F.lit(0.0), lambda t, v: t + v)


def apply_whitening(vectors: DataFrame, model: DataFrame) -> DataFrame:
    """`vectors` (dims, x and others) with their place along each axis, scaled to a variance of 1, in the array `whitened`."""
    joined = vectors.join(model, "dims")
    return joined.withColumn("whitened", F.transform("axes", lambda a: _dot(F.col("x"), F.col("mean"), a["vector"]) / F.sqrt(a["value"])))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable row of `vectors` (vec_id, embedding) along its first principal components.

    Returns per row and component vec_id, component (from 1), n (distinct vectors), deviation (squared distance
    from their mean, times n squared; null if it doesn't fit a long), whitened, explained and identity_error (how far
    the covariance of the whitened vectors is from the identity at most). Vectors of different length are whitened
    apart. Vectors that are null or empty, or hold null or non-finite components, give no rows; nor does a table
    whose vectors are all equal. Other columns of `vectors` are not read.
    """
    steps = keep(step_vectors(vectors), "step_vectors")
    distinct = keep(steps.select("dims", "x").distinct(), "distinct_steps")
    model = fit(distinct, components)
    places = apply_whitening(distinct, model)
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    worst = F.greatest(F.lit(0.0), *(F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - int(i == j)) for i, j in pairs))
    errors = places.groupBy("dims").agg(worst.alias("identity_error"))
    square = "transform(zip_with(x, s, (a, b) -> try_subtract(try_multiply(cast(n as decimal(20,0)), cast(a as decimal(20,0))), b)), d -> try_multiply(d, d))"
    deviation = F.expr(f"try_cast(aggregate({square}, cast(0 as decimal(38,0)), (t, d) -> cast(try_add(t, d) as decimal(38,0))) as bigint)")
    rows = apply_whitening(steps, model.join(keep(errors, "whitening_errors"), "dims")).withColumn("deviation", deviation)
    each = rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "axes")).alias("i", "c"))
    return each.select("vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "c.whitened", "c.axes.explained", "identity_error")


def run_whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The whole embeddings table along its first four principal components."""
    return whitened_vectors(read_table(spark, folder, "embeddings"))
