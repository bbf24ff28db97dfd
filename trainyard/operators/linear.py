"""Linear models without intercept: N-step gradient descent and scoring.

Gradient descent is deterministic full-batch descent. From ``w = 0``, step
``t = 1..N`` uses ``step = step_size / sqrt(t)`` and the mean over all rows of
``c·x``, where ``c = w·x − y`` for least squares and ``c = −z`` when
``z·(w·x) < 1`` (else 0, ``z = 2y − 1``) for the hinge loss. The update is
``w' = w·(1 − step·reg) − step·g``; from ``t >= 2`` the loop stops with ``w'``
when ``‖w' − w‖ < tol·max(‖w'‖, 1)``.

Each step is one distributed aggregate over the cached points: every task sums its
rows to one partial gradient of at most d values, the partial sums meet by feature
index, spread over the shuffle partitions, and only the d-vector reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from trainyard.operators.point_sums import Rows, sum_over_points

LEAST_SQUARES = "least_squares"
HINGE = "hinge"


@dataclass
class LinearFit:
    """Weights after gradient descent, the number of steps taken and the rows used."""

    weights: np.ndarray
    steps: int
    rows: int


def _multiplier(loss: str, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    if loss == LEAST_SQUARES:
        return margin - label
    if loss == HINGE:
        z = label * 2.0 - 1.0
        return np.where(z * margin < 1.0, -z, 0.0)
    raise ValueError(f"unknown loss {loss!r}")


def _gradient(points: DataFrame, w: np.ndarray, loss: str, sparse: bool) -> np.ndarray:
    """Σ over rows of c·x: one partial gradient per task, summed by feature index.

    The weights are sent to the executors, not written into the plan, so the plan is the
    same at every step and however wide the model is.
    """
    shipped = points.sparkSession.sparkContext.broadcast(w)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shipped.value
        total = np.zeros(len(weights))
        for batch in batches:
            n = batch.num_rows
            label = batch.column(0).to_numpy(zero_copy_only=False)
            values = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False)
            if sparse:
                at = batch.column(1).flatten().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(n), pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False))
                c = _multiplier(loss, np.bincount(row, values * weights[at], n), label)
                total += np.bincount(at, c[row] * values, len(weights))
            else:
                x = values.reshape(n, len(weights))
                total += _multiplier(loss, x @ weights if weights.any() else np.zeros(n), label) @ x
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["idx", "g"])

    sums = points.mapInArrow(partial, "idx long, g double").groupBy("idx").agg(F.sum("g").alias("g"))
    grad = np.zeros(len(w))
    for r in sums.collect():
        grad[r["idx"]] = r["g"]
    shipped.unpersist()
    return grad


def gradient_descent(points: DataFrame, num_features: int, iterations: int,
                     loss: str = LEAST_SQUARES, reg: float = 0.0, step_size: float = 1.0,
                     tol: float = 1e-3, sparse: bool | None = None) -> LinearFit:
    """Run N full-batch steps on ``label`` plus either ``features`` (dense array of
    width ``num_features``) or ``indices``/``values`` (sparse, zero-based).

    Rows must already be clean (finite, right width); every row counts in the mean.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    is_sparse = sparse if sparse is not None else "indices" in points.columns
    cols = ["label", "indices", "values"] if is_sparse else ["label", "features"]
    cached = points.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = cached.count()
        w = np.zeros(num_features)
        steps = 0
        if n == 0:
            return LinearFit(w, 0, 0)
        for t in range(1, iterations + 1):
            grad = _gradient(cached, w, loss, is_sparse) / n
            step = step_size / math.sqrt(t)
            w_next = w * (1.0 - step * reg) - step * grad
            steps = t
            converged = (t >= 2 and np.linalg.norm(w_next - w)
                         < tol * max(np.linalg.norm(w_next), 1.0))
            w = w_next
            if converged:
                break
        return LinearFit(w, steps, n)
    finally:
        cached.unpersist()


def cross_descent(points: DataFrame, num_features: int, stops: list[int], folds: int, loss: str = HINGE,
                  reg: float = 0.0, step_size: float = 1.0, tol: float = 1e-3) -> np.ndarray:
    """Weights at each of ``stops`` of one descent per fold, on the points outside the fold.

    ``points`` also holds ``fold``, 0 to ``folds`` − 1. All descents share each pass over the
    points, so as many passes as the last stop do. Returns ``folds × stops × num_features``.
    """
    columns = ["indices", "values"] if "indices" in points.columns else ["features"]
    cached = points.select("label", "fold", *columns).persist(StorageLevel.MEMORY_AND_DISK)

    def measure(batch: pa.RecordBatch, rows: Rows, weights: np.ndarray) -> np.ndarray:
        label, fold = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "fold"))
        outside = fold[:, None] != np.arange(folds)
        return rows.sums(np.where(outside, _multiplier(loss, rows.times(weights), label[:, None]), 0.0)).ravel()

    try:
        inside = {r["fold"]: r["count"] for r in cached.groupBy("fold").count().collect()}
        trained = np.array([sum(inside.values()) - inside.get(f, 0) for f in range(folds)])
        w, found = np.zeros((folds, num_features)), []
        running = trained > 0
        for t in range(1, max(stops) + 1):
            if running.any():
                gradient = sum_over_points(cached, w.size, num_features, w, measure).reshape(w.shape)
                step = step_size / math.sqrt(t)
                moved = w * (1.0 - step * reg) - step * gradient / np.maximum(trained, 1)[:, None]
                moved = np.where(running[:, None], moved, w)
                if t >= 2:
                    running &= np.linalg.norm(moved - w, axis=1) >= tol * np.maximum(np.linalg.norm(moved, axis=1), 1.0)
                w = moved
            if t in stops:
                found.append(w)
        return np.stack(found, 1)
    finally:
        cached.unpersist()


def _dense_margins(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Feature by feature, so that classes with equal weights get exactly equal margins.
    margins = np.zeros((len(values), len(weights)))
    for feature, w in zip(values.T, weights.T):
        margins += feature[:, None] * w
    return margins


def _sparse_margins(row: np.ndarray, at: np.ndarray, values: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    covered = (at >= 0) & (at < weights.shape[1])
    at = np.where(covered, at, 0)
    return np.stack([np.bincount(row, values * np.where(covered, w[at], 0.0), n) for w in weights], axis=1)


def with_margins(points: DataFrame, weights: np.ndarray | dict[str, np.ndarray], by: str | None = None) -> DataFrame:
    """The points with ``margins``, one ``w·x`` per weight vector, in place of their vectors.

    ``weights`` holds one vector per row, or one such array for each value of the column
    ``by``; points of other values are left out. Sparse points may have indices that the
    model does not cover; these weigh 0. Margins are null where the vector is null or, if
    dense, of another width than the model.
    """
    sparse = "indices" in points.columns
    vectors = ["indices", "values"] if sparse else ["features"]
    kept = [c for c in points.columns if c not in vectors]
    models = weights if by else {None: weights}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, w in models.items():
                part = batch.filter(pc.equal(batch.column(by), name)) if by else batch
                lengths = pc.list_value_length(part.column(vectors[0]))
                known = pc.is_valid(part.column(vectors[-1])) if sparse else pc.equal(lengths, w.shape[1])
                known = pc.and_(pc.is_valid(lengths), pc.fill_null(known, False))
                unknown = part.filter(pc.invert(known)).select(kept)
                yield unknown.append_column("margins", pa.nulls(unknown.num_rows, pa.list_(pa.float64())))
                part = part.filter(known)
                n = part.num_rows
                flat = [part.column(c).flatten().to_numpy(zero_copy_only=False) for c in vectors]
                if sparse:
                    row = np.repeat(np.arange(n), lengths.filter(known).to_numpy(zero_copy_only=False))
                    margins = _sparse_margins(row, *flat, n, w)
                else:
                    margins = _dense_margins(flat[0].reshape(n, w.shape[1]), w)
                offsets = pa.array(np.arange(n + 1) * len(w), pa.int32())
                yield part.select(kept).append_column(
                    "margins", pa.ListArray.from_arrays(offsets, pa.array(margins.ravel(), pa.float64())))

    schema = StructType([*points.select(*kept).schema.fields, StructField("margins", ArrayType(DoubleType()))])
    return points.mapInArrow(score, schema)


def join_margins(points: DataFrame, weights: DataFrame, shapes: dict[str, tuple[int, int]], by: str) -> DataFrame:
    """What ``with_margins`` gives, for models too large to send to every task.

    ``weights`` holds model, class_id, feature_idx and weight; ``shapes`` each model's number of
    classes and features. Entries of the vectors meet their weights in a join, and their products
    are summed per point and class.
    """
    sparse = "indices" in points.columns
    vectors = ["indices", "values"] if sparse else ["features"]
    kept = [c for c in points.columns if c not in vectors]
    classes, width = (F.create_map(*[F.lit(x) for name, shape in shapes.items() for x in (name, shape[i])])[F.col(by)]
                      for i in (0, 1))
    whole = (F.col("indices").isNotNull() & F.col("values").isNotNull() if sparse
             else F.coalesce(F.size("features") == width, F.lit(False)))
    rows = points.select(F.monotonically_increasing_id().alias("_row"), *kept, whole.alias("_whole"), *vectors)
    entries = (rows.select("_row", *kept, "_whole", F.explode_outer(F.arrays_zip(*vectors)).alias("_e"))
               .select("_row", *kept, "_whole", F.col("_e.indices").alias("_at"), F.col("_e.values").alias("_x")) if sparse
               else rows.select("_row", *kept, "_whole", F.posexplode_outer("features").alias("_at", "_x")))
    # Class 0 of a model with several classes is the pivot: its weights are 0.
    pivots = [name for name, shape in shapes.items() if shape[0] > 1]
    side = (weights.where(~(F.col("model").isin(pivots) & (F.col("class_id") == 0)))
            .groupBy(F.col("model").alias(by), F.col("feature_idx").alias("_at"), F.col("class_id").alias("_class"))
            .agg(F.min("weight").alias("_w")))  # repeated rows are copies
    sums = (entries.join(side, [by, "_at"], "left").groupBy("_row", *kept, "_whole", "_class")
            .agg(F.sum(F.col("_x") * F.col("_w")).alias("_sum")))
    found = sums.groupBy("_row", *kept, "_whole").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("_class").isNotNull(), F.struct("_class", "_sum")))).alias("_sums"))
    margins = F.transform(F.sequence(F.lit(0), classes - 1), lambda c: F.coalesce(F.col("_sums")[c], F.lit(0.0)))
    return found.select(*kept, F.when(F.col("_whole"), margins).alias("margins"))


def class_prediction(margins: Column) -> Column:
    """Class with the largest of ``margins`` (one per class), the lowest class on ties."""
    return (F.array_position(margins, F.array_max(margins)) - 1).cast("double")


def binary_prediction(margin: Column) -> Column:
    """1.0 when ``sigmoid(margin) > 0.5`` (that is, margin > 0), else 0.0; null stays null."""
    return F.when(margin.isNotNull(), F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def check_labels(points: DataFrame, num_classes: int, what: str) -> None:
    """Fail unless every label is an integer in 0..K−1."""
    bad = points.where(~((F.col("label") >= 0) & (F.col("label") < num_classes)
                         & (F.col("label") == F.floor("label")))
                       | F.col("label").isNull() | F.isnan("label")).limit(1).count()
    if bad:
        raise ValueError(f"{what}: labels must be integers in 0..{num_classes - 1}")
