"""Unregularised logistic regression, by Newton's method or from earlier gradients.

One pass over the cached points sums up the loss and its gradient for weights that are sent to
the tasks. Models of few weights get their exact Newton step from the whole matrix of second
derivatives. For wide ones, the changes of the gradient over the last steps tell how the loss
bends (L-BFGS), so that a step costs a single pass. A step that does not lower the loss is
halved. The fit ends when the gradient is a tiny fraction of what it was at the start, and fails
when it never gets there.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.operators.point_sums import Rows, sum_over_points

# Models with up to this many weights get the whole matrix of second derivatives.
WHOLE_MATRIX = 400
# Steps that wider ones remember.
_REMEMBERED = 20
# What is added to how the loss bends in each weight, as a share of the largest.
_LEAST_SCALE = 0.1


def _probabilities(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of classes 1 and up, and each row's log of the sum over all classes."""
    top = np.maximum(margins.max(1), 0)
    powers = np.exp(margins - top[:, None])
    total = powers.sum(1) + np.exp(-top)
    return powers / total[:, None], top + np.log(total)


def _measure_loss(batch: pa.RecordBatch, rows: Rows, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and, for models of few weights, all second derivatives."""
    margins = rows.times(weights)
    p, log_total = _probabilities(margins)
    labels = batch.column("label").to_numpy(zero_copy_only=False)
    is_class = labels[:, None] == np.arange(1, len(weights) + 1)
    loss = log_total.sum() - margins[is_class].sum()
    gradient = rows.sums(p - is_class)
    if weights.size > WHOLE_MATRIX:
        return np.concatenate([[loss], gradient.ravel()])
    x = rows.x
    if rows.at is not None:
        x = np.zeros((rows.n, rows.width))
        np.add.at(x, (rows.row, rows.at), rows.x)
    bend = [[(x * (p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x for b in range(len(weights))] for a in range(len(weights))]
    return np.concatenate([[loss], gradient.ravel(), np.block(bend).ravel()])


def _measure_scale(batch: pa.RecordBatch, rows: Rows, weights: np.ndarray) -> np.ndarray:
    """For each weight, a bound on how the loss bends when all weights change together."""
    p, _ = _probabilities(rows.times(weights))
    values = rows.width if rows.at is None else np.bincount(rows.row, minlength=rows.n)[:, None]
    return rows.sums(p * (1 - p) * values, squared=True).ravel()


def _remembered_step(gradient: np.ndarray, scale: np.ndarray, past: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A step towards the minimum, from past steps and how each of them changed the gradient.

    ``scale`` tells for each weight how the loss bends at the start of the fit.
    """
    left, shares = -gradient, []
    for step, change in reversed(past):
        shares.append((step @ left) / (step @ change))
        left = left - shares[-1] * change
    found = left / scale
    if past:
        step, change = past[-1]
        found *= (step @ change) / (change @ (change / scale))
    for (step, change), share in zip(past, reversed(shares), strict=True):
        found += step * (share - (change @ found) / (step @ change))
    return found


def fit_logistic(points: DataFrame, num_classes: int, num_features: int,
                 max_steps: int | None = None, tol: float | None = None) -> np.ndarray:
    """Logistic regression without intercept or penalty.

    ``points`` holds ``label`` in 0..K−1 and ``features`` (dense array) or zero-based
    ``indices``/``values``. Returns a ``(K−1) × d`` matrix in pivot form: row ``c−1`` is class
    c's vector with class 0 fixed at zero. The fit ends when the gradient is at most ``tol``
    times that at zero weights (unless given, 1e-7, or 1e-4 for wide models); if this takes more
    than ``max_steps`` steps (unless given, 60, or 1000 for wide models), it fails. Where the
    classes can be told apart without error there is no minimum, and the weights are those at which
    the gradient got that small.
    """
    columns = ["indices", "values"] if "indices" in points.columns else ["features"]
    cached = points.select(F.col("label").cast("double").alias("label"), *columns).persist(StorageLevel.MEMORY_AND_DISK)
    shape = num_classes - 1, num_features
    size = shape[0] * shape[1]
    curvature = size * size if size <= WHOLE_MATRIX else 0
    tol = tol or (1e-7 if size <= WHOLE_MATRIX else 1e-4)
    max_steps = max_steps or (60 if size <= WHOLE_MATRIX else 1000)
    past = deque(maxlen=_REMEMBERED)

    def measured(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = sum_over_points(cached, 1 + size + curvature, num_features, w.reshape(shape), _measure_loss)
        return sums[0], sums[1:size + 1], sums[size + 1:]

    try:
        w = np.zeros(size)
        loss, gradient, bend = measured(w)
        first = np.linalg.norm(gradient)
        if size > WHOLE_MATRIX:
            scale = sum_over_points(cached, size, num_features, w.reshape(shape), _measure_scale)
            # Rare features would otherwise get large weights that fit single points.
            scale = scale + (_LEAST_SCALE * scale.max() or 1)
        for _ in range(max_steps):
            if np.linalg.norm(gradient) <= tol * first:
                return w.reshape(shape)
            if size <= WHOLE_MATRIX:
                step = np.linalg.lstsq(bend.reshape(size, size), -gradient)[0]
            else:
                step = _remembered_step(gradient, scale, past)
            for _ in range(40):
                trial = measured(w + step)
                if trial[0] <= loss + 1e-4 * (gradient @ step) + 1e-12 * abs(loss):
                    break
                step = step / 2
            change = trial[1] - gradient
            if step @ change > 1e-12 * np.linalg.norm(step) * np.linalg.norm(change):
                past.append((step, change))
            w, (loss, gradient, bend) = w + step, trial
        raise RuntimeError(f"logistic regression did not converge in {max_steps} steps: the gradient is still "
                           f"{np.linalg.norm(gradient) / first:.1e} of what it was")
    finally:
        cached.unpersist()
