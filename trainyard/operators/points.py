"""Labelled point tables: usability checks, profiles and the keyed train/test split.

Dense points are ``(point_id, dataset, label, features ARRAY<DOUBLE>)``; sparse
points add ``num_features`` and hold ``indices``/``values`` arrays. A dataset's
dense width is the most common array length (the larger on ties), found with
one small aggregate per dataset and joined back (one row per dataset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.functions.columns import all_finite, is_finite, keyed_split


def dense_widths(points: DataFrame) -> DataFrame:
    """``dataset, width``: most common non-null features length, larger on ties."""
    lengths = (points.where(F.col("features").isNotNull())
               .groupBy("dataset", F.size("features").alias("len"))
               .agg(F.count(F.lit(1)).alias("cnt")))
    return lengths.groupBy("dataset").agg(
        F.max(F.struct("cnt", "len")).getField("len").cast("int").alias("width"))


def dense_faults(points: DataFrame) -> DataFrame:
    """Every dense point with its dataset width and fault flags, plus ``usable``."""
    widths = dense_widths(points)
    # One row per dataset: sent to the points, which then stay where they are.
    j = points.join(F.broadcast(widths), "dataset", "left")
    null_label = F.col("label").isNull()
    null_features = F.col("features").isNull()
    bad_element = ~null_features & ~all_finite(F.col("features"))
    wrong_width = ~null_features & (F.size("features") != F.col("width"))
    usable = is_finite(F.col("label")) & ~null_features & ~wrong_width & ~bad_element
    return j.select("*", null_label.alias("null_label"), null_features.alias("null_features"),
                    bad_element.alias("bad_element"), wrong_width.alias("wrong_width"),
                    usable.alias("usable"))


def usable_dense(points: DataFrame, dataset: str) -> tuple[DataFrame, DataFrame]:
    """(usable points, all points with fault flags) of one dataset."""
    flagged = dense_faults(points.where(F.col("dataset") == dataset))
    return flagged.where("usable"), flagged


def dense_profile(points: DataFrame) -> DataFrame:
    """Per dataset: width, rows, usable points, counts of each fault, usable labels."""
    f = dense_faults(points)
    return f.groupBy("dataset").agg(
        F.first("width").alias("width"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("usable"), 1)).cast("bigint").alias("usable"),
        F.count(F.when(F.col("null_label"), 1)).cast("bigint").alias("null_label"),
        F.count(F.when(F.col("null_features"), 1)).cast("bigint").alias("null_features"),
        F.count(F.when(F.col("bad_element"), 1)).cast("bigint").alias("bad_element"),
        F.count(F.when(F.col("wrong_width"), 1)).cast("bigint").alias("wrong_width"),
        F.array_sort(F.collect_set(F.when(F.col("usable"), F.col("label")))).alias("labels"))


def sparse_profile(points: DataFrame) -> DataFrame:
    """Per dataset: rows, null labels, empty vectors, width, non-zero statistics,
    label set and malformed vectors (unsorted, out of range, or length mismatch)."""
    idx = F.col("indices")
    n = F.size(idx)
    ascending = F.forall(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                         lambda i: (n <= 1) | (F.get(idx, i) > F.get(idx, i - 1)))
    in_range = F.forall(idx, lambda i: (i >= 0) & (i < F.col("num_features")))
    bad = ~ascending | ~in_range | (n != F.size("values"))
    flagged = points.select("dataset", "label", "num_features", "indices", n.alias("nnz"),
                            bad.alias("bad"))
    n = F.col("nnz")
    return flagged.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("label").isNull(), 1)).cast("bigint").alias("null_label"),
        F.count(F.when(n == 0, 1)).cast("bigint").alias("empty"),
        F.max("num_features").cast("int").alias("num_features"),
        F.max(n).cast("int").alias("max_nnz"),
        F.sum(n).cast("bigint").alias("total_nnz"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.count(F.when(F.col("bad"), 1)).cast("bigint").alias("bad_vectors"))


def with_keyed_split(points: DataFrame, key: str, train_weight: float = 0.6,
                     test_weight: float = 0.4, seed: int = 11) -> DataFrame:
    """Add ``split`` from the seeded hash of ``key``: stable under any repartitioning."""
    return points.withColumn("split", keyed_split(F.col(key), train_weight, test_weight, seed))


def random_split(points: DataFrame, train_weight: float = 0.6, test_weight: float = 0.4,
                 seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Unkeyed seeded split for frames without an id (``DataFrame.randomSplit``).

    Membership depends on partitioning and row order, so it is only repeatable
    on the same input layout; prefer :func:`with_keyed_split` when a key exists.
    """
    train, test = points.randomSplit([train_weight, test_weight], seed)
    return train, test
