"""Jobs over the typed ``ratings`` table and the given factor tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that fit models run their fits eagerly and return the report.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.functions.columns import (
    HOLDOUT_SPLITS, THREE_WAY_SPLITS, holdout_split, is_finite, three_way_split, ts_bucket)
from trainyard.operators import ratings as R
from trainyard.operators.als import choose_best, fit_als, search_grid
from trainyard.session import output_path
from trainyard.sources.tables import read_table


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _factors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "user_factors"),
            read_table(spark, tables_dir, "item_factors"))


def profile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows, exact distinct users and titles, unusable, out-of-range and copied rows."""
    return R.profile(_ratings(spark, tables_dir))


def approx_profile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows with fixed-memory distinct-user and distinct-title estimates."""
    return R.approx_profile(_ratings(spark, tables_dir))


def bucket_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating keyed by the last digit of its timestamp."""
    return R.with_bucket(_ratings(spark, tables_dir))


def holdout_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings labelled train or test by timestamp digit."""
    return R.label_holdout(_ratings(spark, tables_dir))


def three_way_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings labelled train, validation, test or unused by timestamp digit."""
    return R.label_three_way(_ratings(spark, tables_dir))


def rating_split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split of both schemes, with unusable rows."""
    return R.split_sizes(_ratings(spark, tables_dir))


def rating_pair_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of how many times one user rates one title."""
    return R.pair_repeats(_ratings(spark, tables_dir))


def predict_given_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A prediction for every usable rating whose user and title have factors."""
    users, items = _factors(spark, tables_dir)
    return R.predict(_ratings(spark, tables_dir), users, items)


def _holdout_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, items = _factors(spark, tables_dir)
    labelled = R.label_holdout(_ratings(spark, tables_dir))
    return R.evaluate_model(labelled, "split", users, items, HOLDOUT_SPLITS)


def cold_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holdout split: scored rows and rows whose user, title or both lack factors."""
    t = _holdout_eval(spark, tables_dir)
    return t.select("split", *[F.col(c).cast("bigint").alias(n) for c, n in
                               (("scored", "scored"), ("cold_user", "cold_user"),
                                ("cold_item", "cold_item"), ("cold_both", "cold_both"))])


def rating_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated-pair RMSE of the given factors on each holdout split."""
    t = _holdout_eval(spark, tables_dir)
    return t.select("split", F.col("scored").cast("bigint").alias("rows"),
                    F.col("pairs").cast("bigint"),
                    R.pair_weighted_rmse(F.col("k_s"), F.col("k_k"), F.col("scored")).alias("rmse"))


def rating_rmse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary per-row RMSE of the given factors on each holdout split."""
    t = _holdout_eval(spark, tables_dir)
    return t.select("split", F.col("scored").cast("bigint").alias("rows"),
                    R.row_rmse(F.col("sse"), F.col("scored")).alias("rmse"))


def rating_rmse_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated-pair RMSE of the given factors on all four three-way splits."""
    users, items = _factors(spark, tables_dir)
    labelled = R.label_three_way(_ratings(spark, tables_dir))
    t = R.evaluate_model(labelled, "split", users, items, THREE_WAY_SPLITS)
    return t.select("split", F.col("rows").cast("bigint"),
                    (F.col("rows") - F.col("scored")).cast("bigint").alias("cold"),
                    R.pair_weighted_rmse(F.col("k_s"), F.col("k_k"), F.col("scored")).alias("rmse"))


def rating_rmse_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per timestamp bucket: usable rows, scored rows, mean rating, repeated-pair RMSE."""
    users, items = _factors(spark, tables_dir)
    labelled = R.usable(_ratings(spark, tables_dir)).withColumn("bucket", ts_bucket(F.col("ts")))
    t = R.evaluate_model(labelled, "bucket", users, items)
    return t.select(F.col("bucket").cast("bigint"), F.col("rows").cast("bigint"),
                    F.col("scored").cast("bigint"),
                    (F.col("sum_rating") / F.col("rows")).alias("mean_rating"),
                    R.pair_weighted_rmse(F.col("k_s"), F.col("k_k"), F.col("scored")).alias("rmse"))


def write_rating_predictions(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write every scorable usable rating with its prediction, partitioned by holdout
    split (replacing an earlier run), and return rows and distinct pairs per split."""
    out_dir = out_dir or output_path(spark, "rating_predictions")
    users, items = _factors(spark, tables_dir)
    scored = R.predict(_ratings(spark, tables_dir), users, items)
    b = ts_bucket(F.col("ts"))
    (scored.select("*", b.alias("bucket"), holdout_split(b).alias("split"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(out_dir))
    written = spark.read.parquet(out_dir)
    return (written.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_written"),
        F.count_distinct("user_id", "item_id").cast("bigint").alias("pairs")))


def fit_factor_model(spark: SparkSession, tables_dir: str, rank: int = 8, iterations: int = 10,
                     reg: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Factorise all usable ratings; returns both factor tables as
    ``side ('user'|'item'), id, features``."""
    train = R.usable(_ratings(spark, tables_dir)).select("user_id", "item_id", "rating")
    model = fit_als(train, rank, iterations, reg).write(out_dir or output_path(spark, "fit_als", uuid.uuid4().hex))
    return (model.user_factors.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(model.item_factors.select(F.lit("item").alias("side"), "id", "features")))


def als_holdout_report(spark: SparkSession, ratings: DataFrame, rank: int = 8,
                       iterations: int = 10, reg: float = 0.1, out_dir: str | None = None) -> dict:
    """Fit ALS on the holdout train rows of ``ratings`` and evaluate on the test rows.

    ``ratings`` must hold usable rows with user_id, item_id, rating, ts. Returns the
    counts (before splitting), the fitted model and its test evaluation.
    """
    b = ts_bucket(F.col("ts"))
    labelled = ratings.select("user_id", "item_id", "rating", "ts",
                              holdout_split(b).alias("split")).persist()
    try:
        counts = labelled.agg(
            F.count(F.lit(1)).alias("num_ratings"),
            F.countDistinct("user_id").alias("num_users"),
            F.countDistinct("item_id").alias("num_items"),
            F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
            F.count(F.when(F.col("split") == "test", 1)).alias("test_rows")).first().asDict()
        train = labelled.where(F.col("split") == "train")
        model = fit_als(train, rank, iterations, reg)
        if out_dir:
            model = model.write(out_dir)
        test = labelled.where(F.col("split") == "test")
        t = R.evaluate_model(test, "split", model.user_factors, model.item_factors,
                             ["test"]).first()
        rmse = None if t["scored"] == 0 else (t["k_s"] / t["k_k"]) ** 0.5
        counts.update(cold_rows=int(t["rows"] - t["scored"]), rmse=rmse, rank=rank,
                      iterations=iterations, reg=float(reg))
        return {"counts": counts, "model": model}
    finally:
        labelled.unpersist()


ALS_REPORT_SCHEMA = ("num_ratings bigint, num_users bigint, num_items bigint, train_rows bigint, "
                     "test_rows bigint, cold_rows bigint, rank int, iterations int, reg double, "
                     "rmse double")


def als_report_ratings(spark: SparkSession, tables_dir: str, rank: int = 8, iterations: int = 10,
                       reg: float = 0.1) -> DataFrame:
    """Single ALS fit on the holdout train split of all usable ratings; test RMSE
    and dataset counts. The fitted factors are written as tables."""
    usable = R.usable(_ratings(spark, tables_dir))
    rep = als_holdout_report(spark, usable, rank, iterations, reg,
                             out_dir=output_path(spark, "als_report_ratings"))["counts"]
    cols = [c.split()[0] for c in ALS_REPORT_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(rep[c] for c in cols)], ALS_REPORT_SCHEMA)


def grid_search(spark: SparkSession, ratings: DataFrame, grid=None) -> dict:
    """The 18-candidate model search on usable ``ratings`` split three ways.

    Returns split counts, every candidate's scores and the winner (lowest finite
    validation RMSE, earliest on ties, not refitted).
    """
    b = ts_bucket(F.col("ts"))
    labelled = ratings.select("user_id", "item_id", "rating", "ts",
                              three_way_split(b).alias("split")).persist()
    try:
        c = labelled.agg(*[F.count(F.when(F.col("split") == s, 1)).alias(f"{s}_rows")
                           for s in THREE_WAY_SPLITS]).first().asDict()
        train = labelled.where(F.col("split") == "train")
        evaluated = labelled.where(F.col("split").isin("validation", "test"))
        cands = search_grid(train, evaluated, "split", grid)
    finally:
        labelled.unpersist()
    return {"counts": c, "candidates": cands}


GRID_SCORES_SCHEMA = "grid_idx int, rank int, iterations int, reg double, validation_rmse double"
GRID_SEARCH_SCHEMA = ("train_rows bigint, validation_rows bigint, test_rows bigint, "
                      "unused_rows bigint, rank int, iterations int, reg double, "
                      "validation_rmse double, test_rmse double")


def grid_scores_frame(spark: SparkSession, cands) -> DataFrame:
    """One row per candidate with its validation RMSE, in grid order."""
    return spark.createDataFrame(
        [(c.grid_idx, c.rank, c.iterations, float(c.reg), c.scores.get("validation"))
         for c in cands], GRID_SCORES_SCHEMA)


def grid_winner_frame(spark: SparkSession, result: dict, extra: dict | None = None,
                      schema: str = GRID_SEARCH_SCHEMA) -> DataFrame:
    """One row: split counts and the chosen candidate's parameters and scores."""
    best = choose_best(result["candidates"])
    c = result["counts"]
    row = dict(extra or {})
    row.update(train_rows=c["train_rows"], validation_rows=c["validation_rows"],
               test_rows=c["test_rows"], unused_rows=c["unused_rows"], rank=best.rank,
               iterations=best.iterations, reg=float(best.reg),
               validation_rmse=best.scores.get("validation"), test_rmse=best.scores.get("test"))
    cols = [s.split()[0] for s in schema.split(", ")]
    return spark.createDataFrame([tuple(row[k] for k in cols)], schema)


def write_grid_scores(spark: SparkSession, result: dict, path: str) -> None:
    """Write every candidate's scores to ``path``, replacing those of an earlier search."""
    grid_scores_frame(spark, result["candidates"]).coalesce(1).write.mode("overwrite").parquet(path)


def als_grid_scores_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of all 18 candidates fitted on the typed ratings table."""
    res = grid_search(spark, R.usable(_ratings(spark, tables_dir)))
    return grid_scores_frame(spark, res["candidates"])


def als_grid_search_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winner of the 18-candidate search on the typed ratings table; all scores are
    written as a table."""
    res = grid_search(spark, R.usable(_ratings(spark, tables_dir)))
    write_grid_scores(spark, res, output_path(spark, "als_grid_search_ratings"))
    return grid_winner_frame(spark, res)



GRID_TRACE_SCHEMA = ("grid_idx int, rank int, iterations int, reg double, validation_rmse double, "
                     "test_rmse double, chosen boolean")


def als_grid_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search candidate's validation and test RMSE on the typed ratings table,
    with the chosen one marked: shows whether the validation choice holds on test.

    Test scores come from the same fits (no refit); the choice rule is the search's.
    """
    res = grid_search(spark, R.usable(_ratings(spark, tables_dir)))
    best = choose_best(res["candidates"]).grid_idx
    return spark.createDataFrame(
        [(c.grid_idx, c.rank, c.iterations, float(c.reg), c.scores.get("validation"),
          c.scores.get("test"), c.grid_idx == best) for c in res["candidates"]],
        GRID_TRACE_SCHEMA)


WARM_GRID_SCHEMA = ("grid_idx int, rank int, iterations int, reg double, train_loss double, "
                    "validation_rmse double, chosen boolean, test_rmse double")


def als_warm_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search candidate on the typed ratings table with its training loss, and the test RMSE
    of the chosen one: shows what further iterations of the same fit still gain."""
    res = grid_search(spark, R.usable(_ratings(spark, tables_dir)))
    best = choose_best(res["candidates"]).grid_idx
    return spark.createDataFrame(
        [(c.grid_idx, c.rank, c.iterations, float(c.reg), c.train_loss, c.scores.get("validation"),
          c.grid_idx == best, c.scores.get("test") if c.grid_idx == best else None) for c in res["candidates"]],
        WARM_GRID_SCHEMA)


BACKTEST_SCHEMA = ("year int, train_rows bigint, test_rows bigint, cold_rows bigint, mean_rmse double, "
                   "rmse double")


def als_backtest(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2023, 2024, 2025, 2026),
                 rank: int = 8, iterations: int = 10, reg: float = 0.1) -> DataFrame:
    """How well a model of all earlier ratings predicts those of a year, beside their mean rating.

    Years are calendar years in UTC. Later ratings never touch a year's result. Both errors
    cover the same rows: those whose user and title were rated before.
    """
    ratings = R.usable(_ratings(spark, tables_dir)).where(is_finite(F.col("rating")))
    start = {year: int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) for y in years for year in (y, y + 1)}
    rows = []
    for year in years:
        train = ratings.where(F.col("ts") < start[year])
        test = ratings.where((F.col("ts") >= start[year]) & (F.col("ts") < start[year + 1]))
        known = train.agg(F.count("*").alias("rows"), F.avg("rating").alias("mean")).first()
        if not known["rows"]:
            count = test.count()
            rows.append((year, 0, count, count, None, None))
            continue
        model = fit_als(train, rank, iterations, reg).write(output_path(spark, "als_backtest", str(year)))
        # The mean rating as a model of rank 1 over the same users and titles.
        mean = [side.select("id", F.array(F.lit(value)).alias("features")) for side, value in
                ((model.user_factors, known["mean"]), (model.item_factors, 1.0))]
        labelled = test.withColumn("split", F.lit("test"))
        found, plain = (R.evaluate_model(labelled, "split", *sides, ["test"]).first() for sides in
                        ((model.user_factors, model.item_factors), mean))
        errors = [(t["k_s"] / t["k_k"]) ** 0.5 if t["scored"] else None for t in (plain, found)]
        rows.append((year, known["rows"], int(found["rows"]), int(found["rows"] - found["scored"]), *errors))
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)
