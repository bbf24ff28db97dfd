"""Logistic fits against a brute-force Newton solver on the same points."""

from __future__ import annotations

import os

import numpy as np
import pytest

from trainyard.plans import training_jobs as TR
from trainyard.operators import logistic
from trainyard.operators import points as P
from trainyard.operators.logistic import fit_logistic
from trainyard.operators.point_sums import sum_over_points


def _usable(spark, tables_dir, dataset):
    pts = spark.read.parquet(os.path.join(tables_dir, "dense_points.parquet"))
    usable, _ = P.usable_dense(pts, dataset)
    rows = usable.select("label", "features").collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows])


def _newton_softmax(x, y, k, iters=100):
    """Pivot-form multinomial logistic regression (class 0 fixed at 0) by Newton steps."""
    n, d = x.shape
    w = np.zeros((k - 1, d))
    onehot = np.eye(k)[y.astype(int)][:, 1:]
    for _ in range(iters):
        m = np.hstack([np.zeros((n, 1)), x @ w.T])
        p = np.exp(m - m.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p1 = p[:, 1:]
        grad = ((p1 - onehot).T @ x).ravel() / n
        h = np.zeros(((k - 1) * d, (k - 1) * d))
        for a in range(k - 1):
            for b in range(k - 1):
                coef = p1[:, a] * ((a == b) - p1[:, b])
                h[a * d:(a + 1) * d, b * d:(b + 1) * d] = (x * coef[:, None]).T @ x / n
        step = np.linalg.solve(h, grad)
        w -= step.reshape(k - 1, d)
        if np.abs(step).max() < 1e-13:
            break
    return w


def _mean_log_loss(x, y, w):
    m = np.hstack([np.zeros((len(x), 1)), x @ w.T])
    mx = m.max(axis=1, keepdims=True)
    lse = (mx[:, 0] + np.log(np.exp(m - mx).sum(axis=1)))
    return float(np.mean(lse - m[np.arange(len(y)), y.astype(int)]))


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_binary_matches_newton(spark, data_root, sf):
    sf001 = os.path.join(data_root, sf)
    x, y = _usable(spark, sf001, "churn_flags")
    exact = _newton_softmax(x, y, 2)[0]
    got = np.array([r.weight for r in TR.fit_logistic_binary(spark, sf001)
                    .orderBy("feature_idx").collect()])
    assert got == pytest.approx(exact, rel=1e-3, abs=1e-6)
    assert _mean_log_loss(x, y, got[None, :]) == pytest.approx(
        _mean_log_loss(x, y, exact[None, :]), rel=1e-6)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_multinomial_matches_newton(spark, data_root, sf):
    sf001 = os.path.join(data_root, sf)
    x, y = _usable(spark, sf001, "grade_bands")
    exact = _newton_softmax(x, y, 4)
    rows = TR.fit_logistic_multinomial(spark, sf001).collect()
    got = np.zeros_like(exact)
    for r in rows:
        got[r.class_id - 1, r.feature_idx] = r.weight
    assert got == pytest.approx(exact, rel=1e-3, abs=1e-6)


def test_report_accuracy_matches_exact_minimiser(spark, sf001):
    import hashlib

    pts = spark.read.parquet(os.path.join(sf001, "dense_points.parquet"))
    usable, _ = P.usable_dense(pts, "grade_bands")
    rows = usable.select("point_id", "label", "features").collect()

    def is_train(pid):
        return int(hashlib.md5(f"11:{pid}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.6

    train = [r for r in rows if is_train(r.point_id)]
    test = [r for r in rows if not is_train(r.point_id)]
    w = _newton_softmax(np.array([r.features for r in train]), np.array([r.label for r in train]), 4)
    m = np.hstack([np.zeros((len(test), 1)), np.array([r.features for r in test]) @ w.T])
    exact_acc = float(np.mean(np.argmax(m, axis=1) == np.array([r.label for r in test])))
    rep = TR.logistic_report_points(spark, sf001).first()
    assert (rep.train_rows, rep.test_rows) == (len(train), len(test))
    assert rep.accuracy == pytest.approx(exact_acc, abs=0.02)


def test_text_report_accuracy_matches_exact_minimiser(spark, sf001):
    import hashlib

    from trainyard.sources import text_readers as T

    lines = spark.read.parquet(os.path.join(sf001, "libsvm_lines.parquet"))
    pts = T.read_libsvm(lines, "tiny_bin").collect()
    d = pts[0].num_features

    def dense(r):
        x = np.zeros(d)
        x[list(r.indices)] = r.values
        return x

    def is_train(line_id):
        return int(hashlib.md5(f"11:{line_id}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.6

    train = [r for r in pts if is_train(r.line_id)]
    test = [r for r in pts if not is_train(r.line_id)]
    w = _newton_softmax(np.array([dense(r) for r in train]), np.array([r.label for r in train]), 2)
    margins = np.array([dense(r) for r in test]) @ w[0]
    exact_acc = float(np.mean((margins > 0).astype(float) == np.array([r.label for r in test])))
    rep = TR.logistic_regression_report(spark, sf001).first()
    assert (rep.train_rows, rep.test_rows) == (len(train), len(test))
    assert rep.accuracy == pytest.approx(exact_acc, abs=0.02)


def test_sparse_and_dense_fits_agree(spark):
    r = np.random.default_rng(3)
    x = np.where(r.random((400, 4)) < 0.5, 0.0, r.normal(size=(400, 4)))
    y = np.argmax(x @ r.normal(size=(4, 3)) + r.gumbel(size=(400, 3)), axis=1)
    dense = spark.createDataFrame([(float(c), row.tolist()) for c, row in zip(y, x)], "label double, features array<double>")
    sparse = spark.createDataFrame(
        [(float(c), np.flatnonzero(row).tolist(), row[row != 0].tolist()) for c, row in zip(y, x)],
        "label double, indices array<int>, values array<double>")
    assert fit_logistic(sparse, 3, 4) == pytest.approx(fit_logistic(dense, 3, 4), abs=1e-4)


def test_wide_models_reach_the_same_minimum(spark):
    """Models with too many weights for the whole second-derivative matrix."""
    r = np.random.default_rng(5)
    x = np.where(r.random((3000, 150)) < 0.8, 0.0, r.normal(size=(3000, 150)))
    y = np.argmax(x @ r.normal(size=(150, 4)) * 0.3 + r.gumbel(size=(3000, 4)), axis=1)
    sparse = spark.createDataFrame(
        [(float(c), np.flatnonzero(row).tolist(), row[row != 0].tolist()) for c, row in zip(y, x)],
        "label double, indices array<int>, values array<double>")
    assert fit_logistic(sparse, 4, 150, tol=1e-7) == pytest.approx(_newton_softmax(x, y, 4), abs=1e-4)


def test_unfinished_fits_fail(spark):
    points = spark.createDataFrame([(0.0, [1.0]), (1.0, [0.5]), (1.0, [2.0])], "label double, features array<double>")
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_logistic(points, 2, 1, max_steps=1)


def test_wide_fits_need_few_passes_where_some_labels_are_wrong(spark, monkeypatch):
    """Points that nearly all can be told apart: the loss is flat in most directions, but has a minimum."""
    r = np.random.default_rng(7)
    words, labels = r.zipf(1.3, size=(4000, 30)) % 300, r.integers(0, 3, 4000)
    words[:, :3] = 300 + 100 * labels[:, None] + r.integers(0, 100, (4000, 3))
    labels[:60] = (labels[:60] + 1) % 3
    points = spark.createDataFrame(
        [(float(c), *(v.tolist() for v in np.unique(row, return_counts=True))) for c, row in zip(labels, words)],
        "label double, indices array<int>, counts array<int>").selectExpr(
        "label", "indices", "cast(counts as array<double>) as values").coalesce(2)
    passes = []
    monkeypatch.setattr(logistic, "sum_over_points", lambda *given: passes.append(1) or sum_over_points(*given))
    weights = logistic.fit_logistic(points, 3, 600)
    margins = np.stack([np.zeros(4000), *(w[words].sum(1) for w in weights)], 1)
    assert (margins.argmax(1) == labels)[60:].mean() > 0.99
    assert len(passes) < 50
