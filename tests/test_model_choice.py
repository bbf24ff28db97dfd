"""Cross-validated step counts, and quality figures of models whose datasets are empty."""

from __future__ import annotations

import hashlib

import numpy as np

from trainyard.plans import ratings_jobs, training_jobs

POINTS = "point_id long, dataset string, label double, features array<double>"


def descent(x: np.ndarray, y: np.ndarray, steps: int) -> np.ndarray:
    """The hinge-loss recurrence, one plain step after the other."""
    w, z = np.zeros(x.shape[1]), 2 * y - 1
    for t in range(1, steps + 1):
        step = 1 / np.sqrt(t)
        moved = w * (1 - 0.01 * step) - step * (np.where(z * (x @ w) < 1, -z, 0) @ x) / len(y)
        done = t >= 2 and np.linalg.norm(moved - w) < 1e-3 * max(np.linalg.norm(moved), 1)
        w = moved
        if done:
            break
    return w


def area(scores: np.ndarray, y: np.ndarray) -> float:
    gaps = scores[y == 1][:, None] - scores[y == 0][None, :]
    return float(((gaps > 0) + 0.5 * (gaps == 0)).mean())


def test_cross_validation_equals_a_fit_for_each_fold(spark, tmp_path):
    r = np.random.default_rng(8)
    x = r.normal(size=(240, 5)).round(2)
    y = (x @ r.normal(size=5) + r.normal(size=240) > 0).astype(float)
    rows = [(i, "made_up", float(c), v.tolist()) for i, (c, v) in enumerate(zip(y, x, strict=True))]
    rows += [(900, "made_up", None, x[0].tolist()), (901, "other", 1.0, [1.0])]
    spark.createDataFrame(rows, POINTS).write.parquet(f"{tmp_path}/dense_points.parquet")
    fold = np.array([int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16) % 3 for i in range(240)])
    expected = {n: np.mean([area(x[fold == f] @ descent(x[fold != f], y[fold != f], n), y[fold == f]) for f in range(3)])
                for n in (2, 5, 30)}
    found = training_jobs.svm_cross_validation(spark, str(tmp_path), "made_up", iterations=(5, 2, 30)).collect()
    assert [r["iterations"] for r in found] == [2, 5, 30]
    assert np.allclose([r["mean_auc"] for r in found], list(expected.values()))
    assert [r["iterations"] for r in found if r["chosen"]] == [max(expected, key=lambda n: (expected[n], -n))]


def test_decisions_use_the_best_threshold_of_the_train_points(spark, tmp_path):
    r = np.random.default_rng(5)
    x = r.normal(size=(300, 4)).round(1)
    y = (x @ r.normal(size=4) + r.normal(size=300) > 0.8).astype(float)
    rows = [(i, "made_up", float(c), v.tolist()) for i, (c, v) in enumerate(zip(y, x, strict=True))]
    spark.createDataFrame(rows, POINTS).write.parquet(f"{tmp_path}/dense_points.parquet")
    train = np.array([int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.6 for i in range(300)])
    margin = (x @ descent(x[train], y[train], 10)).round(6)

    def table(t: float, part: np.ndarray) -> list[int]:
        yes, true = margin[part] >= t, y[part] == 1
        return [int(n.sum()) for n in (yes & true, yes & ~true, ~yes & true, ~yes & ~true)]

    f1 = {t: 2 * tp / (2 * tp + fp + fn) for t in margin[train] for tp, fp, fn, _ in [table(t, train)]}
    best = max(f1, key=lambda t: (f1[t], t))
    found = training_jobs.svm_decision_report(spark, str(tmp_path), "made_up").first()
    tp, fp, fn, tn = table(best, ~train)
    assert abs(found["threshold"] - best) < 2e-6 and abs(found["train_f1"] - f1[best]) < 1e-12
    assert [found[c] for c in ("tp", "fp", "fn", "tn")] == [tp, fp, fn, tn]
    assert (found["precision"], found["recall"]) == (tp / (tp + fp), tp / (tp + fn))
    nobody = training_jobs.svm_decision_report(spark, str(tmp_path), "absent").first()
    assert nobody["dataset"] == "absent" and set(nobody[1:]) == {None}


def test_backtest_counts_and_mean_error(spark, tmp_path):
    jan = {2021: 1609459200, 2022: 1640995200, 2023: 1672531200}
    rows = [(1, 1, 4.0, jan[2022] - 1), (1, 2, 2.0, -5), (2, 1, 3.0, jan[2021]), (1, 1, 5.0, jan[2022]),
            (2, 2, 1.0, jan[2023] - 1), (3, 1, 1.0, jan[2022]), (1, 1, None, jan[2022]), (2, 2, 4.0, jan[2023])]
    spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long").write.parquet(
        f"{tmp_path}/ratings.parquet")
    found = ratings_jobs.als_backtest(spark, str(tmp_path), (1969, 2022), rank=2, iterations=3).collect()
    assert tuple(found[0]) == (1969, 0, 1, 1, None, None)
    assert tuple(found[1])[:4] == (2022, 3, 3, 1)
    assert abs(found[1]["mean_rmse"] - ((2 ** 2 + 2 ** 2) / 2) ** 0.5) < 1e-9 and found[1]["rmse"] > 0
