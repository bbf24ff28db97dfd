"""Gradient descent, logistic regression, scoring and ROC area on small cases
with hand-computed answers, plus a differential check against pyspark.mllib."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trainyard.operators import linear as L
from trainyard.operators import metrics as M
from trainyard.operators.logistic import fit_logistic
from trainyard.sources import text_readers as T


def _lines(spark, dataset, lines):
    return spark.createDataFrame([(i, dataset, s) for i, s in enumerate(lines)],
                                 "line_id bigint, dataset string, line string")


def test_least_squares_one_step(spark):
    pts = T.read_dense_points(_lines(spark, "d", ["1,1 0", "2,0 1", "3,1 1"]), "d")
    fit = L.gradient_descent(pts, 2, 1, L.LEAST_SQUARES)
    assert fit.weights == pytest.approx([4 / 3, 5 / 3]) and fit.steps == 1
    pred = pts.select("label", (F.col("features")[0] * fit.weights[0]
                                + F.col("features")[1] * fit.weights[1]).alias("p"))
    mse = pred.agg(F.avg(F.pow(F.col("label") - F.col("p"), 2))).first()[0]
    assert mse == pytest.approx(2 / 27)


def test_hinge_steps_and_auc(spark):
    pts = T.read_libsvm(_lines(spark, "s", ["1 1:2 3:1", "0 2:1", "1 1:1", "0 2:2 3:1"]), "s")
    one = L.gradient_descent(pts, 3, 1, L.HINGE, reg=0.01)
    assert one.weights == pytest.approx([0.75, -0.75, 0.0])
    two = L.gradient_descent(pts, 3, 2, L.HINGE, reg=0.01)
    assert two.weights == pytest.approx([0.921473, -0.921473, 0.0], abs=1e-6)
    scored = L.with_margins(pts.select("label", "indices", "values"), one.weights[None]).select(
        "label", F.col("margins")[0].alias("score"))
    margins = sorted(r.score for r in scored.collect())
    assert margins == pytest.approx(sorted([1.5, -0.75, 0.75, -1.5]))
    assert M.exact_auc(scored, [], "score", "label").first()["auc"] == pytest.approx(1.0)


def test_dense_and_sparse_paths_agree(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 5))
    y = x @ np.array([1.0, -2.0, 0.5, 0.0, 3.0]) + rng.normal(scale=0.1, size=40)
    dense = spark.createDataFrame([(float(a), [float(v) for v in row]) for a, row in zip(y, x)],
                                  "label double, features array<double>")
    sparse = dense.select("label", F.sequence(F.lit(0), F.lit(4)).alias("indices"),
                          F.col("features").alias("values"))
    a = L.gradient_descent(dense, 5, 7, L.LEAST_SQUARES, step_size=0.1)
    b = L.gradient_descent(sparse, 5, 7, L.LEAST_SQUARES, step_size=0.1)
    assert a.weights == pytest.approx(b.weights, rel=1e-12) and a.steps == b.steps
    # the same recurrence in NumPy
    w = np.zeros(5)
    for t in range(1, 8):
        w_next = w - (0.1 / math.sqrt(t)) * ((x @ w - y) @ x) / len(y)
        done = t >= 2 and np.linalg.norm(w_next - w) < 1e-3 * max(np.linalg.norm(w_next), 1)
        w = w_next
        if done:
            break
    assert a.weights == pytest.approx(w, rel=1e-10)


def test_matches_mllib_svm(spark):
    mllib = pytest.importorskip("pyspark.mllib.classification")
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.regression import LabeledPoint

    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4))
    y = (x @ np.array([1.0, -1.0, 0.5, 2.0]) + rng.normal(scale=0.5, size=60) > 0).astype(float)
    try:
        rdd = spark.sparkContext.parallelize(
            [LabeledPoint(a, Vectors.dense(r)) for a, r in zip(y, x)], 2)
        ref = mllib.SVMWithSGD.train(rdd, iterations=6, step=1.0, regParam=0.01,
                                     miniBatchFraction=1.0, intercept=False)
    except Exception as exc:  # the RDD-based trainer is not available everywhere
        pytest.skip(f"pyspark.mllib SVM unavailable: {exc}")
    df = spark.createDataFrame([(float(a), [float(v) for v in r]) for a, r in zip(y, x)],
                               "label double, features array<double>")
    ours = L.gradient_descent(df, 4, 6, L.HINGE, reg=0.01)
    assert ours.weights == pytest.approx(np.array(ref.weights), rel=1e-9, abs=1e-12)


def test_auc_ties_half(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)],
                               "score double, label double")
    assert M.exact_auc(df, [], "score", "label").first()["auc"] == pytest.approx(0.875)
    assert M.binned_auc(df, [], "score", "label").first()["auc"] == pytest.approx(0.875)


def test_auc_edge_cases_and_monotone_law(spark):
    pos_only = spark.createDataFrame([(0.3, 1.0), (0.1, 1.0)], "score double, label double")
    assert M.exact_auc(pos_only, [], "score", "label").first()["auc"] == 1.0
    neg_only = spark.createDataFrame([(0.3, 0.0)], "score double, label double")
    assert M.exact_auc(neg_only, [], "score", "label").first()["auc"] == 0.0
    rng = np.random.default_rng(5)
    rows = [(float(s), float(rng.random() < 0.4)) for s in rng.normal(size=300).round(1)]
    df = spark.createDataFrame(rows, "score double, label double")
    a = M.exact_auc(df, [], "score", "label", num_buckets=7).first()["auc"]
    b = M.exact_auc(df.select(F.exp(F.col("score") * 3).alias("score"), "label"), [],
                    "score", "label", num_buckets=3).first()["auc"]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert a == pytest.approx(brute) and b == pytest.approx(brute)


def test_multinomial_fixture_and_class_ties(spark):
    rows = []
    for j in range(3):
        for label in (j, j, (j + 1) % 3, (j + 2) % 3):
            feats = [0.0, 0.0, 0.0]
            feats[j] = 1.0
            rows.append((float(label), feats))
    df = spark.createDataFrame(rows, "label double, features array<double>")
    w = fit_logistic(df, 3, 3)
    out = L.with_margins(df, np.vstack([np.zeros(3), w])).select(
        "label", L.class_prediction(F.col("margins")).alias("p")).collect()
    assert sum(r.label == r.p for r in out) / len(out) == pytest.approx(0.5)
    zero = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    tie = zero.select(L.class_prediction(F.array(F.lit(0.0), F.lit(0.0), F.lit(0.0))).alias("m"),
                      L.binary_prediction(F.lit(0.0)).alias("b")).first()
    assert tie.m == 0.0 and tie.b == 0.0


def test_binned_auc_close_to_exact(spark):
    rng = np.random.default_rng(11)
    n = 5000
    y = (rng.random(n) < 0.45).astype(float)
    s = rng.normal(size=n) + y * 0.8
    df = spark.createDataFrame([(float(a), float(b), "g" if i % 3 else "h")
                                for i, (a, b) in enumerate(zip(s, y))],
                               "score double, label double, grp string")
    exact = {r.grp: r.auc for r in M.exact_auc(df, ["grp"]).collect()}
    approx = {r.grp: r.auc for r in M.binned_auc(df, ["grp"]).collect()}
    for g in exact:
        assert approx[g] == pytest.approx(exact[g], rel=0.015)


def test_auc_keeps_null_groups_and_groups_without_scored_rows(spark):
    df = spark.createDataFrame(
        [(None, 0.2, 0.0), (None, 0.9, 1.0), ("none", None, 1.0), ("none", 0.3, None), ("both", 0.5, 1.0),
         ("both", 0.5, 0.0)], "grp string, score double, label double")
    expected = {None: (1, 1, 1.0), "none": (0, 0, None), "both": (1, 1, 0.5)}
    for area in (M.exact_auc, M.binned_auc):
        assert {r.grp: (r.positives, r.negatives, r.auc) for r in area(df, ["grp"]).collect()} == expected


def test_margins_of_odd_vectors(spark):
    dense = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, None), (3, [float("nan"), 1.0])],
                                  "id int, features array<double>")
    weights = np.array([[3.0, 4.0], [0.0, 1.0]])
    got = {r["id"]: r["margins"] for r in L.with_margins(dense, weights).collect()}
    assert (got[0], got[1], got[2]) == ([11.0, 2.0], None, None) and all(map(math.isnan, got[3]))
    sparse = spark.createDataFrame([("a", [0, 7], [2.0, 5.0]), ("b", [], []), ("c", [0], None), ("other", [0], [1.0])],
                                   "model string, indices array<int>, values array<double>")
    found = L.with_margins(sparse, {"a": weights, "b": weights[:1], "c": weights}, "model").collect()
    assert {r["model"]: r["margins"] for r in found} == {"a": [6.0, 0.0], "b": [0.0], "c": None}
