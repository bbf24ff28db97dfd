"""Quality metrics as distributed aggregates: MSE, accuracy, exact and binned ROC area.

Exact ROC area is the Mann–Whitney statistic: over (positive, negative) pairs,
the share where the positive scores higher, ties counting half. It needs, for
every distinct score, the number of negatives scoring lower: a prefix sum in
score order. A single ordered window would pull a whole dataset into one task,
so the prefix sum runs in two levels instead:

1. rows collapse to one row per distinct (group, score) with its positive and
   negative counts;
2. distinct scores are range-partitioned into buckets (Spark samples the
   boundaries; a bucket is a contiguous score range) and that assignment is
   checkpointed so every later use sees the same buckets;
3. per-bucket negative totals (one row per bucket) give each bucket's offset;
4. a window per (group, bucket) finishes the prefix sum inside the bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainyard.functions.joins import fits_broadcast
from trainyard.session import ensure_checkpoint_dir


def mean_squared_error(scored: DataFrame, by: list[str], label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Per group: rows with a label and a prediction, and the mean of (label − prediction)²."""
    ok = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return ok.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"))


def accuracy(scored: DataFrame, by: list[str], label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """Per group: scored rows, correct predictions and their share (micro precision)."""
    g = scored.groupBy(*by).agg(
        F.count(F.when(F.col(label).isNotNull() & F.col(prediction).isNotNull(), 1))
        .cast("bigint").alias("rows"),
        F.count(F.when(F.col(label) == F.col(prediction), 1)).cast("bigint").alias("correct"))
    return g.withColumn("accuracy", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")))


def _auc_from_counts(pos: Column, neg: Column, concordant: Column) -> Column:
    """Ties-half ROC area from totals; 1.0 with positives only, 0.0 with negatives only."""
    return (F.when((pos + neg) == 0, F.lit(None).cast("double"))
            .when(neg == 0, F.lit(1.0))
            .when(pos == 0, F.lit(0.0))
            .otherwise(concordant / (pos.cast("double") * neg.cast("double"))))


def _binary_rows(scored: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Positives and negatives of each score; rows that do not count share a null score."""
    ok = F.col(score).isNotNull() & F.col(label).isin(0.0, 1.0)
    rows = scored.select(*by, F.when(ok, F.col(score)).alias("score"), F.when(ok, F.col(label)).alias(label))
    return rows.groupBy(*by, "score").agg(
        F.count(F.when(F.col(label) == 1.0, 1)).cast("bigint").alias("p"),
        F.count(F.when(F.col(label) == 0.0, 1)).cast("bigint").alias("n"))


def _join_null_safe(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` in which null equals null."""
    side = side.select(*[F.col(k).alias(f"_side_{k}") for k in keys], *[c for c in side.columns if c not in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_side_{k}"))
    return rows.join(side, same).drop(*[f"_side_{k}" for k in keys])


def exact_auc(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
              num_buckets: int | None = None) -> DataFrame:
    """Exact ties-half ROC area per group, with positive and negative counts.

    Only rows with a non-null score and a label of 0 or 1 count. A group without
    such rows has counts of 0 and a null area.
    """
    spark = scored.sparkSession
    ensure_checkpoint_dir(spark)
    buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = _binary_rows(scored, by, score, label)
    ranged = (distinct.repartitionByRange(buckets, *[F.col(c) for c in by], F.col("score"))
              .withColumn("bucket", F.spark_partition_id())
              .checkpoint(eager=True))
    per_bucket = ranged.groupBy(*by, "bucket").agg(F.sum("n").alias("nb"))
    order = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*by, "bucket",
                                F.coalesce(F.sum("nb").over(order), F.lit(0)).alias("offset"))
    inner = (Window.partitionBy(*by, "bucket").orderBy("score")
             .rowsBetween(Window.unboundedPreceding, -1))
    below = F.col("offset") + F.coalesce(F.sum("n").over(inner), F.lit(0))
    contrib = _join_null_safe(ranged, offsets, [*by, "bucket"]).select(
        *by, "p", "n", (F.col("p") * (below + F.col("n") * 0.5)).alias("c"))
    totals = contrib.groupBy(*by).agg(F.sum("p").alias("positives"),
                                      F.sum("n").alias("negatives"), F.sum("c").alias("c"))
    return totals.select(*by, F.col("positives").cast("bigint"),
                         F.col("negatives").cast("bigint"),
                         _auc_from_counts(F.col("positives"), F.col("negatives"), F.col("c"))
                         .alias("auc"))


def _count_below(score: Column, edges: Column, most: int) -> Column:
    """Number of values strictly below ``score`` in a sorted array of at most ``most``, by binary search."""
    steps = F.sequence(F.lit(1), F.lit(max(1, math.ceil(math.log2(most + 1)))))

    def halve(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        go_right = score > F.get(edges, mid)
        return F.when(lo >= hi, acc).otherwise(F.struct(
            F.when(go_right, mid + 1).otherwise(lo).alias("lo"),
            F.when(go_right, hi).otherwise(mid).alias("hi")))

    start = F.struct(F.lit(0).alias("lo"), F.greatest(F.size(edges), F.lit(0)).alias("hi"))
    return F.aggregate(steps, start, halve)["lo"]


# Edge arrays of up to this many groups are sent to all tasks; more take a shuffle join.
MAX_BROADCAST_GROUPS = 5_000


def binned_auc(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
               num_bins: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """ROC area per group from at most ``num_bins`` score bins (no sort of the rows).

    Bin edges are approximate score quantiles per group (one sketch aggregate); a
    positive and a negative in the same bin count as a tie. Rows count as in
    :func:`exact_auc`. The edges are checkpointed, so that they are found once.
    """
    if not by:
        one = binned_auc(scored.withColumn("_all", F.lit(0)), ["_all"], score, label,
                         num_bins, accuracy)
        return one.drop("_all")
    ensure_checkpoint_dir(scored.sparkSession)
    ok = F.col(score).isNotNull() & F.col(label).isin(0.0, 1.0)
    rows = scored.select(*by, F.when(ok, F.col(score)).alias("_score"), F.when(ok, F.col(label)).alias("y"))
    probs = [i / num_bins for i in range(1, num_bins)]
    edges = rows.groupBy(*by).agg(F.array_distinct(
        F.percentile_approx("_score", probs, accuracy)).alias("_edges")).checkpoint()
    if fits_broadcast(edges, MAX_BROADCAST_GROUPS):
        edges = F.broadcast(edges)
    binned = _join_null_safe(rows, edges, by).select(
        *by, F.when(F.col("_score").isNotNull(), _count_below(F.col("_score"), F.col("_edges"), num_bins))
        .alias("bin"), "y")
    counts = binned.groupBy(*by, "bin").agg(
        F.count(F.when(F.col("y") == 1.0, 1)).alias("p"),
        F.count(F.when(F.col("y") == 0.0, 1)).alias("n"))
    order = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n").over(order), F.lit(0))
    contrib = counts.select(*by, "p", "n", (F.col("p") * (below + F.col("n") * 0.5)).alias("c"))
    totals = contrib.groupBy(*by).agg(F.sum("p").alias("positives"),
                                      F.sum("n").alias("negatives"), F.sum("c").alias("c"))
    return totals.select(*by, F.col("positives").cast("bigint"),
                         F.col("negatives").cast("bigint"),
                         _auc_from_counts(F.col("positives"), F.col("negatives"), F.col("c"))
                         .alias("auc"))


def best_threshold(scored: DataFrame, score: str = "score", label: str = "label") -> tuple[float, float] | None:
    """The score from which on a yes gives the highest F1 on these rows, and that F1.

    Every distinct score is a candidate, and the largest one wins a tie. None without rows that
    have a score and a label of 0 or 1. Counts are summed as for ``exact_auc``, in two levels.
    """
    spark = scored.sparkSession
    ensure_checkpoint_dir(spark)
    distinct = _binary_rows(scored, [], score, label).where(F.col("score").isNotNull())
    ranged = (distinct.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), F.col("score"))
              .withColumn("bucket", F.spark_partition_id()).checkpoint(eager=True))
    # One row for each bucket, of which there are as many as shuffle partitions.
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("bucket").agg(F.sum("p").alias("bp"), F.sum("n").alias("bn"))
    positives = totals.agg(F.sum("bp")).first()[0]
    offsets = totals.select("bucket", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(c) for c in ("bp", "bn")])
    inner = Window.partitionBy("bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    counts = ranged.join(F.broadcast(offsets), "bucket").select(
        "score", (F.col("bp") + F.sum("p").over(inner)).alias("tp"), (F.col("bn") + F.sum("n").over(inner)).alias("fp"))
    # 2·tp + fp + fn = tp + fp + all positives
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.lit(positives))
    best = counts.agg(F.max(F.struct(f1.alias("f1"), "score")).alias("best")).first()["best"]
    return None if best is None else (best["score"], best["f1"])
