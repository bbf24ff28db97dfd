"""Jobs that put a factor model to use: recommendations, their quality, similar titles
and vectors for newcomers. Each takes a session and the folder holding the tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.functions.columns import is_finite
from trainyard.operators import ratings as R
from trainyard.operators import recommend
from trainyard.session import output_path
from trainyard.sources.tables import read_table


def _vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (recommend.valid_vectors(read_table(spark, tables_dir, "user_factors")),
            recommend.valid_vectors(read_table(spark, tables_dir, "item_factors")))


def _pairs(ratings: DataFrame) -> DataFrame:
    return ratings.select(F.col("user_id").alias("query_id"), F.col("item_id").alias("id")).distinct()


def recommend_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best titles for every user of the given factors, without those they rated."""
    users, items = _vectors(spark, tables_dir)
    rated = _pairs(read_table(spark, tables_dir, "ratings"))
    return recommend.best_matches(users, items, rated, k).select(
        F.col("query_id").alias("user_id"), "rank", F.col("id").alias("item_id"), "score")


def similar_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k titles with the most similar vectors, by cosine, for every title."""
    titles = recommend.unit_vectors(_vectors(spark, tables_dir)[1])
    itself = titles.select(F.col("id").alias("query_id"), "id")
    return recommend.best_matches(titles, titles, itself, k).select(
        F.col("query_id").alias("item_id"), "rank", F.col("id").alias("similar_id"), F.col("score").alias("similarity"))


def ranking_report(spark: SparkSession, tables_dir: str, k: int = 10, like: float = 4.0) -> DataFrame:
    """Whether the k best titles unseen in train include those that users liked in test.

    A title is liked when a test rating of it is at least ``like`` and the user has no
    train rating of it. Only users with a vector and a liked title are judged.
    """
    users, items = _vectors(spark, tables_dir)
    labelled = R.label_holdout(read_table(spark, tables_dir, "ratings"))
    seen = _pairs(labelled.where("split = 'train'"))
    liked = (_pairs(labelled.where((F.col("split") == "test") & is_finite(F.col("rating")) & (F.col("rating") >= like)))
             .join(seen, ["query_id", "id"], "left_anti")
             .join(users.select(F.col("id").alias("query_id")), "query_id", "left_semi"))
    judged = users.join(liked.select(F.col("query_id").alias("id")), "id", "left_semi")
    return recommend.ranking_quality(recommend.best_matches(judged, items, seen, k), liked, k)


def fold_in_cold_start(spark: SparkSession, tables_dir: str, reg: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Vectors for users and titles that the given factors lack, from their ratings.

    Writes them under ``out_dir`` as ``user_factors.parquet`` and ``item_factors.parquet``, in
    the form of the given tables, and returns one row per vector and factor.
    """
    out_dir = out_dir or output_path(spark, "fold_in_cold_start", uuid.uuid4().hex)
    users, items = _vectors(spark, tables_dir)
    ratings = read_table(spark, tables_dir, "ratings")
    (recommend.fold_in(ratings, "user", users, items, reg).withColumn("side", F.lit("user"))
     .unionByName(recommend.fold_in(ratings, "item", items, users, reg).withColumn("side", F.lit("item")))
     .write.parquet(f"{out_dir}/solved"))
    solved = spark.read.parquet(f"{out_dir}/solved")
    for side in ("user", "item"):
        solved.where(F.col("side") == side).select("id", F.col("features").cast("array<float>")).write.parquet(
            f"{out_dir}/{side}_factors.parquet")
    return solved.select("side", "id", "ratings_used", F.posexplode("features").alias("factor_idx", "value")).select(
        "side", "id", "factor_idx", "ratings_used", "value")
