"""Training jobs: fit a linear model on labelled points, score held-out or training
rows, report one quality figure, and write the scored rows as a table.

Point frames passed to the shared report functions hold ``label`` and either
``features`` (dense arrays of one width) or ``indices``/``values`` (sparse),
plus a key column for the seeded split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.functions.columns import keyed_number, keyed_split
from trainyard.operators import linear as L
from trainyard.operators import metrics as M
from trainyard.operators import points as P
from trainyard.operators.logistic import fit_logistic
from trainyard.session import output_path
from trainyard.sources import text_readers as T
from trainyard.sources.tables import read_table

SVM_REG = 0.01


def _margins(points: DataFrame, weights: np.ndarray, *keep: str) -> DataFrame:
    vectors = ["indices", "values"] if "indices" in points.columns else ["features"]
    return L.with_margins(points.select(*keep, *vectors), np.atleast_2d(weights))


def _width(points: DataFrame) -> int:
    if "indices" in points.columns:
        row = points.agg(F.max("num_features").alias("d")).first()
    else:
        row = points.agg(F.max(F.size("features")).alias("d")).first()
    return int(row["d"] or 0)


def _one_row(spark: SparkSession, schema: str, values: dict) -> DataFrame:
    cols = [c.strip().split()[0] for c in schema.split(",")]
    return spark.createDataFrame([tuple(values[c] for c in cols)], schema)


def _require_binary(points: DataFrame, what: str) -> None:
    if points.where(~F.col("label").isin(0.0, 1.0)).limit(1).count():
        raise ValueError(f"{what}: labels must be 0 or 1")


def regression_report(points: DataFrame, num_features: int, iterations: int,
                      predictions_path: str | None) -> dict:
    """Fit N least-squares steps on all rows, score the same rows and return the MSE."""
    fit = L.gradient_descent(points, num_features, iterations, L.LEAST_SQUARES)
    scored = _margins(points, fit.weights, "label").select("label", F.col("margins")[0].alias("prediction"))
    if predictions_path:
        scored.write.mode("overwrite").parquet(predictions_path)
        scored = points.sparkSession.read.parquet(predictions_path)
    mse = scored.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("m")).first()["m"]
    return {"fit": fit, "mse": mse}


def svm_report(points: DataFrame, key: str, num_features: int, iterations: int,
               train_weight: float, test_weight: float, predictions_path: str | None,
               seed: int = 11) -> dict:
    """Keyed split, N hinge steps on train, exact ROC area of raw test margins."""
    labelled = points.withColumn("split", keyed_split(F.col(key), train_weight, test_weight, seed))
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    fit = L.gradient_descent(train, num_features, iterations, L.HINGE, reg=SVM_REG)
    scored = _margins(test, fit.weights, key, "label").select(key, "label", F.col("margins")[0].alias("score"))
    if predictions_path:
        scored.write.mode("overwrite").parquet(predictions_path)
        scored = points.sparkSession.read.parquet(predictions_path)
    auc = M.exact_auc(scored, [], "score", "label").first()
    test_rows = scored.count()
    return {"fit": fit, "train_rows": fit.rows, "test_rows": test_rows,
            "auc": None if auc is None else auc["auc"]}


def logistic_report(points: DataFrame, key: str, num_classes: int, num_features: int,
                    train_weight: float, test_weight: float, predictions_path: str | None,
                    seed: int = 11) -> dict:
    """Keyed split, unregularised logistic fit on train, accuracy of test predictions."""
    labelled = points.withColumn("split", keyed_split(F.col(key), train_weight, test_weight, seed))
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    train_rows = train.count()
    weights = (fit_logistic(train, num_classes, num_features) if train_rows
               else np.zeros((num_classes - 1, num_features)))
    # Class 0 is the pivot: its weights are 0.
    margins = F.col("margins")
    pred = L.binary_prediction(margins[1]) if num_classes == 2 else L.class_prediction(margins)
    scored = _margins(test, np.vstack([np.zeros(num_features), weights]), key, "label").select(
        key, "label", pred.alias("prediction"))
    if predictions_path:
        scored.write.mode("overwrite").parquet(predictions_path)
        scored = points.sparkSession.read.parquet(predictions_path)
    acc = M.accuracy(scored, []).first()
    return {"weights": weights, "train_rows": train_rows,
            "test_rows": scored.count(), "accuracy": None if acc is None else acc["accuracy"]}


# ----------------------------------------------------------- typed points

def _usable_dense(spark, tables_dir, dataset):
    usable, flagged = P.usable_dense(read_table(spark, tables_dir, "dense_points"), dataset)
    return usable.select("point_id", "label", "features", "width"), flagged


def _dense_width(usable: DataFrame) -> int:
    row = usable.agg(F.max("width").alias("w")).first()
    return int(row["w"] or 0)


def fit_linear_regression(spark: SparkSession, tables_dir: str, dataset: str = "energy_use",
                          iterations: int = 5) -> DataFrame:
    """Least-squares weights after at most N gradient steps on usable dense points."""
    usable, _ = _usable_dense(spark, tables_dir, dataset)
    fit = L.gradient_descent(usable, _dense_width(usable), iterations, L.LEAST_SQUARES)
    return spark.createDataFrame([(j, float(w), fit.steps) for j, w in enumerate(fit.weights)],
                                 "feature_idx int, weight double, steps int")


def _sparse_binary(spark, tables_dir, dataset):
    pts = read_table(spark, tables_dir, "sparse_points").where(F.col("dataset") == dataset)
    return pts


def fit_linear_svm(spark: SparkSession, tables_dir: str, dataset: str = "web_spam",
                   iterations: int = 10) -> DataFrame:
    """Hinge-loss weights (L2 0.01) after at most N steps on a wide sparse dataset."""
    pts = _sparse_binary(spark, tables_dir, dataset)
    d = _width(pts)
    rows = pts.where(F.col("label").isin(0.0, 1.0))
    fit = L.gradient_descent(rows, d, iterations, L.HINGE, reg=SVM_REG)
    return spark.createDataFrame([(j, float(w), fit.steps) for j, w in enumerate(fit.weights)],
                                 "feature_idx int, weight double, steps int")


def fit_linear_svm_dense(spark: SparkSession, tables_dir: str, dataset: str = "churn_flags",
                         iterations: int = 10) -> DataFrame:
    """Hinge-loss weights (L2 0.01) after at most N steps on usable dense 0/1 points."""
    usable, _ = _usable_dense(spark, tables_dir, dataset)
    rows = usable.where(F.col("label").isin(0.0, 1.0))
    fit = L.gradient_descent(rows, _dense_width(usable), iterations, L.HINGE, reg=SVM_REG)
    return spark.createDataFrame([(j, float(w), fit.steps) for j, w in enumerate(fit.weights)],
                                 "feature_idx int, weight double, steps int")


def fit_logistic_binary(spark: SparkSession, tables_dir: str, dataset: str = "churn_flags"
                        ) -> DataFrame:
    """Two-class logistic weights minimising mean log loss (no intercept or penalty)."""
    usable, _ = _usable_dense(spark, tables_dir, dataset)
    L.check_labels(usable, 2, dataset)
    w = fit_logistic(usable, 2, _dense_width(usable))[0]
    return spark.createDataFrame([(j, float(x)) for j, x in enumerate(w)],
                                 "feature_idx int, weight double")


def fit_logistic_multinomial(spark: SparkSession, tables_dir: str, dataset: str = "grade_bands",
                             num_classes: int = 4) -> DataFrame:
    """K-class logistic weights in pivot form (class 0 fixed at zero)."""
    usable, _ = _usable_dense(spark, tables_dir, dataset)
    L.check_labels(usable, num_classes, dataset)
    w = fit_logistic(usable, num_classes, _dense_width(usable))
    return spark.createDataFrame(
        [(c + 1, j, float(x)) for c in range(w.shape[0]) for j, x in enumerate(w[c])],
        "class_id int, feature_idx int, weight double")


def fit_logistic_sparse(spark: SparkSession, tables_dir: str, dataset: str = "forum_topics",
                        num_classes: int = 5) -> DataFrame:
    """K-class logistic weights in pivot form on a wide sparse dataset (non-zero weights)."""
    pts = _sparse_binary(spark, tables_dir, dataset).where(F.col("label").isNotNull())
    L.check_labels(pts, num_classes, dataset)
    w = fit_logistic(pts, num_classes, _width(pts))
    return spark.createDataFrame(
        [(c + 1, int(j), float(w[c, j])) for c in range(w.shape[0]) for j in np.flatnonzero(w[c])],
        "class_id int, feature_idx int, weight double")


def linear_regression_report_points(spark: SparkSession, tables_dir: str,
                                    dataset: str = "energy_use", iterations: int = 5) -> DataFrame:
    """N-step least squares on usable dense points; training MSE and dropped points."""
    usable, flagged = _usable_dense(spark, tables_dir, dataset)
    dropped = flagged.where(~F.coalesce(F.col("usable"), F.lit(False))).count()
    rep = regression_report(usable, _dense_width(usable), iterations,
                            output_path(spark, "linear_regression_report_points", dataset))
    return _one_row(spark, "dataset string, iterations int, rows bigint, dropped bigint, mse double",
                    {"dataset": dataset, "iterations": iterations, "rows": rep["fit"].rows,
                     "dropped": dropped, "mse": rep["mse"]})


def svm_report_points(spark: SparkSession, tables_dir: str, dataset: str = "web_spam",
                      iterations: int = 10, train_weight: float = 0.6,
                      test_weight: float = 0.4) -> DataFrame:
    """Keyed split of a sparse binary dataset, N-step SVM, exact test ROC area."""
    pts = _sparse_binary(spark, tables_dir, dataset).where(F.col("label").isNotNull())
    _require_binary(pts, dataset)
    rep = svm_report(pts, "point_id", _width(pts), iterations, train_weight, test_weight,
                     output_path(spark, "svm_report_points", dataset))
    return _one_row(spark, "dataset string, iterations int, train_rows bigint, test_rows bigint, "
                           "auc double",
                    {"dataset": dataset, "iterations": iterations, "train_rows": rep["train_rows"],
                     "test_rows": rep["test_rows"], "auc": rep["auc"]})


def svm_report_dense_points(spark: SparkSession, tables_dir: str, dataset: str = "churn_flags",
                            iterations: int = 10, train_weight: float = 0.6,
                            test_weight: float = 0.4) -> DataFrame:
    """Keyed split of usable dense 0/1 points, N-step SVM, exact test ROC area."""
    usable, flagged = _usable_dense(spark, tables_dir, dataset)
    _require_binary(usable, dataset)
    dropped = flagged.where(~F.coalesce(F.col("usable"), F.lit(False))).count()
    rep = svm_report(usable, "point_id", _dense_width(usable), iterations, train_weight,
                     test_weight, output_path(spark, "svm_report_dense_points", dataset))
    return _one_row(spark, "dataset string, iterations int, train_rows bigint, test_rows bigint, "
                           "dropped bigint, auc double",
                    {"dataset": dataset, "iterations": iterations, "train_rows": rep["train_rows"],
                     "test_rows": rep["test_rows"], "dropped": dropped, "auc": rep["auc"]})


def logistic_report_points(spark: SparkSession, tables_dir: str, dataset: str = "grade_bands",
                           num_classes: int = 4, train_weight: float = 0.6,
                           test_weight: float = 0.4) -> DataFrame:
    """Keyed split of usable dense K-class points, logistic fit, test accuracy."""
    usable, _ = _usable_dense(spark, tables_dir, dataset)
    L.check_labels(usable, num_classes, dataset)
    rep = logistic_report(usable, "point_id", num_classes, _dense_width(usable), train_weight,
                          test_weight, output_path(spark, "logistic_report_points", dataset))
    return _one_row(spark, "dataset string, num_classes int, train_rows bigint, test_rows bigint, "
                           "accuracy double",
                    {"dataset": dataset, "num_classes": num_classes,
                     "train_rows": rep["train_rows"], "test_rows": rep["test_rows"],
                     "accuracy": rep["accuracy"]})


def logistic_report_sparse(spark: SparkSession, tables_dir: str, dataset: str = "forum_topics",
                           num_classes: int = 5, train_weight: float = 0.6,
                           test_weight: float = 0.4) -> DataFrame:
    """Keyed split of a wide sparse K-class dataset, logistic fit, test accuracy."""
    pts = _sparse_binary(spark, tables_dir, dataset).where(F.col("label").isNotNull())
    L.check_labels(pts, num_classes, dataset)
    rep = logistic_report(pts, "point_id", num_classes, _width(pts), train_weight, test_weight,
                          output_path(spark, "logistic_report_sparse", dataset))
    return _one_row(spark, "dataset string, num_classes int, train_rows bigint, test_rows bigint, "
                           "accuracy double",
                    {"dataset": dataset, "num_classes": num_classes,
                     "train_rows": rep["train_rows"], "test_rows": rep["test_rows"],
                     "accuracy": rep["accuracy"]})


# ------------------------------------------------------------ text datasets

def linear_regression_report(spark: SparkSession, tables_dir: str, dataset: str = "soil_moisture",
                             iterations: int = 5) -> DataFrame:
    """Parse one dense text dataset strictly, fit N least-squares steps, report
    training MSE; unequal feature widths fail the job."""
    pts = T.read_dense_points(read_table(spark, tables_dir, "point_lines"), dataset)
    w = pts.agg(F.min("num_features").alias("lo"), F.max("num_features").alias("hi"),
                F.count(F.lit(1)).alias("n")).first()
    if w["lo"] != w["hi"]:
        raise ValueError(f"dense dataset {dataset!r}: feature widths differ ({w['lo']}..{w['hi']})")
    rep = regression_report(pts.select("label", "features"), int(w["hi"]), iterations,
                            output_path(spark, "linear_regression_report", dataset))
    return _one_row(spark, "dataset string, iterations int, num_rows bigint, mse double",
                    {"dataset": dataset, "iterations": iterations, "num_rows": w["n"],
                     "mse": rep["mse"]})


def svm_report_text(spark: SparkSession, tables_dir: str, dataset: str = "tiny_bin",
                    train_weight: float = 0.6, test_weight: float = 0.4,
                    iterations: int = 10) -> DataFrame:
    """Parse a binary LIBSVM dataset strictly, keyed split by line, N-step SVM,
    exact test ROC area of raw margins."""
    pts = T.read_libsvm(read_table(spark, tables_dir, "libsvm_lines"), dataset)
    _require_binary(pts, dataset)
    rep = svm_report(pts, "line_id", _width(pts), iterations, train_weight, test_weight,
                     output_path(spark, "svm_report", dataset))
    return _one_row(spark, "dataset string, iterations int, train_rows bigint, test_rows bigint, "
                           "auc double",
                    {"dataset": dataset, "iterations": iterations, "train_rows": rep["train_rows"],
                     "test_rows": rep["test_rows"], "auc": rep["auc"]})


def logistic_regression_report(spark: SparkSession, tables_dir: str, dataset: str = "tiny_bin",
                               train_weight: float = 0.6, test_weight: float = 0.4,
                               num_classes: int = 2) -> DataFrame:
    """Parse a LIBSVM dataset strictly, keyed split by line, K-class logistic fit,
    test accuracy."""
    pts = T.read_libsvm(read_table(spark, tables_dir, "libsvm_lines"), dataset)
    L.check_labels(pts, num_classes, dataset)
    rep = logistic_report(pts, "line_id", num_classes, _width(pts), train_weight, test_weight,
                          output_path(spark, "logistic_regression_report", dataset))
    return _one_row(spark, "dataset string, num_classes int, train_rows bigint, test_rows bigint, "
                           "accuracy double",
                    {"dataset": dataset, "num_classes": num_classes,
                     "train_rows": rep["train_rows"], "test_rows": rep["test_rows"],
                     "accuracy": rep["accuracy"]})


# --------------------------------------------- labelled points from any table

def _flag_points(points: DataFrame) -> DataFrame:
    """``key, label, features`` rows flagged usable by the dense-point rules."""
    flagged = P.dense_faults(points.withColumn("dataset", F.lit("points")))
    return flagged.withColumn("usable", F.coalesce(F.col("usable"), F.lit(False)))


def regression_on_points(points: DataFrame, iterations: int = 5,
                         predictions_path: str | None = None) -> dict:
    """Least-squares report over ``label, features`` rows: unusable rows (null or
    non-finite values, uncommon width) are dropped and counted."""
    flagged = _flag_points(points).persist()
    try:
        counts = flagged.agg(F.count(F.when(F.col("usable"), 1)).alias("rows"),
                             F.count(F.when(~F.col("usable"), 1)).alias("dropped"),
                             F.max(F.when(F.col("usable"), F.col("width"))).alias("width")).first()
        usable = flagged.where("usable").select("label", "features")
        rep = regression_report(usable, int(counts["width"] or 0), iterations, predictions_path)
    finally:
        flagged.unpersist()
    return {"rows": counts["rows"], "dropped": counts["dropped"], "mse": rep["mse"],
            "weights": rep["fit"].weights, "steps": rep["fit"].steps}


def svm_on_points(points: DataFrame, key: str, iterations: int = 10,
                  train_weight: float = 0.6, test_weight: float = 0.4,
                  predictions_path: str | None = None) -> dict:
    """SVM report over ``key, label (0/1), features`` rows, unusable rows dropped."""
    flagged = _flag_points(points)
    usable = flagged.where("usable").select(key, "label", "features", "width")
    _require_binary(usable, "points")
    width = int(usable.agg(F.max("width").alias("w")).first()["w"] or 0)
    rep = svm_report(usable, key, width, iterations, train_weight, test_weight, predictions_path)
    rep["dropped"] = flagged.where(~F.col("usable")).count()
    return rep


def logistic_on_points(points: DataFrame, key: str, num_classes: int,
                       train_weight: float = 0.6, test_weight: float = 0.4,
                       predictions_path: str | None = None) -> dict:
    """Logistic report over ``key, label, features`` rows; unusable rows and labels
    outside 0..K−1 are left out."""
    flagged = _flag_points(points)
    label_ok = (F.col("label") >= 0) & (F.col("label") < num_classes) & (
        F.col("label") == F.floor("label"))
    usable = flagged.where(F.col("usable") & label_ok).select(key, "label", "features", "width")
    width = int(usable.agg(F.max("width").alias("w")).first()["w"] or 0)
    return logistic_report(usable, key, num_classes, width, train_weight, test_weight,
                           predictions_path)


def svm_cross_validation(spark: SparkSession, tables_dir: str, dataset: str = "churn_flags", folds: int = 3,
                         iterations: tuple[int, ...] = (10, 20, 50)) -> DataFrame:
    """Mean ROC area over held-out folds after each number of steps, with the best one marked.

    All folds are trained in the same passes, and fewer steps are read off on the way. Folds
    without points do not count; the smaller number of steps wins a tie.
    """
    points, _ = P.usable_dense(read_table(spark, tables_dir, "dense_points"), dataset)
    points = points.where(F.col("label").isin(0.0, 1.0)).withColumn(
        "fold", (keyed_number(F.col("point_id")) % folds).cast("int"))
    stops = sorted(set(iterations))
    weights = L.cross_descent(points, _width(points), stops, folds, L.HINGE, reg=SVM_REG)
    margins = L.with_margins(points.select("label", "fold", "features"), dict(enumerate(weights)), "fold")
    scored = margins.select("label", "fold", F.posexplode("margins").alias("stop", "score"))
    means = M.exact_auc(scored, ["stop", "fold"]).groupBy("stop").agg(F.avg("auc").alias("mean_auc"))
    found = {r["stop"]: r["mean_auc"] for r in means.collect()}
    best = max((i for i in found if found[i] is not None), key=lambda i: (found[i], -i), default=None)
    return spark.createDataFrame([(n, found.get(i), i == best) for i, n in enumerate(stops)],
                                 "iterations int, mean_auc double, chosen boolean")


def svm_decision_report(spark: SparkSession, tables_dir: str, dataset: str = "churn_flags", iterations: int = 10,
                        train_weight: float = 0.6, test_weight: float = 0.4) -> DataFrame:
    """Yes/no decisions of the linear SVM: the threshold with the highest F1 on train points, and
    its errors on test points. Each test point's margin and decision are written as a table."""
    usable, _ = _usable_dense(spark, tables_dir, dataset)
    _require_binary(usable, dataset)
    labelled = usable.withColumn("split", keyed_split(F.col("point_id"), train_weight, test_weight))
    fit = L.gradient_descent(labelled.where("split = 'train'"), _dense_width(usable), iterations, L.HINGE, reg=SVM_REG)
    scored = _margins(labelled, fit.weights, "point_id", "label", "split").select(
        "point_id", "label", "split", F.round(F.col("margins")[0], 6).alias("margin"))
    threshold, f1 = M.best_threshold(scored.where("split = 'train'"), "margin") or (None, None)
    path = output_path(spark, "svm_decision_report", dataset)
    (scored.where("split = 'test'").select("point_id", "margin", (F.col("margin") >= F.lit(threshold).cast("double")).alias(
        "decision"), "label").write.mode("overwrite").parquet(path))
    yes, label = F.col("decision"), F.col("label")
    counts = {"tp": yes & (label == 1), "fp": yes & (label == 0), "fn": ~yes & (label == 1), "tn": ~yes & (label == 0)}
    known = F.lit(threshold is not None)
    return (spark.read.parquet(path).agg(*[F.when(known, F.count_if(cond)).alias(name) for name, cond in counts.items()])
            .select(F.lit(dataset).alias("dataset"), F.lit(threshold).cast("double").alias("threshold"),
                    F.lit(f1).cast("double").alias("train_f1"), *counts,
                    F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
                    F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall")))
