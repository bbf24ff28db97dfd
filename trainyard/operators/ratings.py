"""Rating tables: buckets, splits, profiles and evaluation of factor models.

A rating row is ``(user_id, item_id, rating, ts)``. A *usable* rating has both a
value and a timestamp. Every split keys a row by the last digit of its own
timestamp, so splits are row-local projections with no shuffle.

Evaluation never joins the raw rating rows to the factor tables. Rows are first
reduced to one row per (label, user, item) pair carrying the pair's moments
``k = count``, ``Σr`` and ``Σr²``; the factor join then runs over distinct pairs,
which also takes a hot user (a shared account holding a large share of all rows)
out of the join. For a pair with prediction ``p`` the squared-error sum is
``s = Σr² - 2pΣr + kp²``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainyard.functions.columns import (
    HOLDOUT_SPLITS, THREE_WAY_SPLITS, array_dot, holdout_split, stack_rows, three_way_split,
    ts_bucket, usable_rating)
from trainyard.functions.joins import DEFAULT_BROADCAST_BYTES, hot_key_join, vectors_fit_broadcast

# Rows that a task groups by pair.
TASK_ROWS = 500_000

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def with_bucket(ratings: DataFrame) -> DataFrame:
    """Every rating row with ``bucket = ts % 10`` (truncated toward zero); nothing dropped."""
    return ratings.select(*RATING_COLUMNS, ts_bucket(F.col("ts")).alias("bucket"))


def usable(ratings: DataFrame) -> DataFrame:
    """Rows with a rating value and a timestamp."""
    return ratings.where(usable_rating(F.col("rating"), F.col("ts")))


def label_holdout(ratings: DataFrame) -> DataFrame:
    """Usable ratings labelled 'train' (bucket < 7) or 'test'."""
    b = ts_bucket(F.col("ts"))
    return usable(ratings).select(*RATING_COLUMNS, b.alias("bucket"),
                                  holdout_split(b).alias("split"))


def label_three_way(ratings: DataFrame, test_from: int = 9) -> DataFrame:
    """Usable ratings labelled 'train', 'validation', 'test' or 'unused' (bucket 8,
    unless ``test_from=8``)."""
    b = ts_bucket(F.col("ts"))
    return usable(ratings).select(*RATING_COLUMNS, b.alias("bucket"),
                                  three_way_split(b, test_from).alias("split"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def split_sizes(ratings: DataFrame) -> DataFrame:
    """Rows per split of both schemes plus 'unusable' rows, every split present.

    One scan with conditional counts (map-side partial aggregation, a single
    tiny final merge), then unpivoted; each scheme's counts add up to the table.
    """
    ok = usable_rating(F.col("rating"), F.col("ts"))
    b = ts_bucket(F.col("ts"))
    hold = holdout_split(b)
    three = three_way_split(b)
    cols = []
    for name in HOLDOUT_SPLITS:
        cols.append(_count_if(ok & (hold == name)).alias(f"h_{name}"))
    for name in THREE_WAY_SPLITS:
        cols.append(_count_if(ok & (three == name)).alias(f"t_{name}"))
    cols.append(_count_if(~ok).alias("bad"))
    wide = ratings.agg(*cols)
    labels, values = [], []
    for name in HOLDOUT_SPLITS + ("unusable",):
        labels.append(f"holdout|{name}")
        values.append([F.col("bad" if name == "unusable" else f"h_{name}")])
    for name in THREE_WAY_SPLITS + ("unusable",):
        labels.append(f"three_way|{name}")
        values.append([F.col("bad" if name == "unusable" else f"t_{name}")])
    long = wide.select(stack_rows(labels, "key", values, ["rows"]))
    return long.select(F.split("key", r"\|")[0].alias("scheme"),
                       F.split("key", r"\|")[1].alias("split"),
                       F.col("rows").cast("bigint").alias("rows"))


def profile(ratings: DataFrame) -> DataFrame:
    """One row: usable rows, exact distinct users and items, unusable rows,
    out-of-range values (below 0.5, above 5 or NaN) and exact copies.

    Identical rows are collapsed first (``m`` copies each), so the distinct counts
    run over distinct rows and a hot user costs one row per distinct rating.
    """
    return profile_distinct(distinct_rows(ratings))


def distinct_rows(ratings: DataFrame) -> DataFrame:
    """Each different rating row once, with its number of copies ``m`` and whether it is usable, ``ok``."""
    ok = usable_rating(F.col("rating"), F.col("ts"))
    return (ratings.select(*RATING_COLUMNS, ok.alias("ok"))
            .groupBy("ok", *RATING_COLUMNS).agg(F.count(F.lit(1)).alias("m")))


def profile_distinct(grouped: DataFrame) -> DataFrame:
    """The profile of ratings given as ``distinct_rows``."""
    bad_value = F.isnan("rating") | (F.col("rating") < 0.5) | (F.col("rating") > 5)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))  # 0 for an empty table too
    return grouped.agg(
        total(F.when(F.col("ok"), F.col("m"))).cast("bigint").alias("num_ratings"),
        F.countDistinct(F.when(F.col("ok"), F.col("user_id"))).cast("bigint").alias("num_users"),
        F.countDistinct(F.when(F.col("ok"), F.col("item_id"))).cast("bigint").alias("num_items"),
        total(F.when(~F.col("ok"), F.col("m"))).cast("bigint").alias("unusable_rows"),
        total(F.when(F.col("ok") & bad_value, F.col("m"))).cast("bigint")
        .alias("out_of_range"),
        total(F.when(F.col("ok"), F.col("m") - 1)).cast("bigint").alias("exact_copies"),
    )


def approx_profile(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact usable-row count with HyperLogLog++ estimates of distinct users and items.

    Memory per task is fixed by ``rsd`` (relative standard deviation), whatever the
    table size; repeats of an id never raise an estimate.
    """
    ok = usable(ratings)
    return ok.agg(
        F.count(F.lit(1)).cast("bigint").alias("num_ratings"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("approx_items"),
    )


def pair_repeats(ratings: DataFrame, guest_user: int = 0) -> DataFrame:
    """How many (user, item) pairs are rated exactly k times, per k."""
    pairs = usable(ratings).groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("k"))
    return (pairs.groupBy("k").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("k").alias("rows"),
        F.count(F.when(F.col("user_id") == guest_user, F.lit(1))).alias("guest_pairs"))
        .select(F.col("k").cast("bigint"), F.col("pairs").cast("bigint"),
                F.col("rows").cast("bigint"), F.col("guest_pairs").cast("bigint")))


def join_factors(rows: DataFrame, factors: DataFrame, id_name: str, vec_name: str, how: str,
                 broadcast_bytes: int) -> DataFrame:
    """Join the vectors of one side onto rows, as ``vec_name``; see attach_factors."""
    side = factors.select(F.col("id").cast("bigint").alias(id_name),
                          F.col("features").alias(vec_name))
    if vectors_fit_broadcast(side, vec_name, broadcast_bytes):
        return rows.join(F.broadcast(side), id_name, how)
    return hot_key_join(rows, side, id_name, how)


def attach_factors(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                   how: str = "inner",
                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join user vectors ``u`` and item vectors ``v`` onto rows keyed by user_id, item_id.

    Factor tables grow with the data, so they are broadcast only under a checked
    size. Above it the join shuffles, and keys holding an outsized share of the rows
    (a shared guest account, the most rated title) are cut into pieces.
    """
    joined = join_factors(rows, user_factors, "user_id", "u", how, broadcast_bytes)
    return join_factors(joined, item_factors, "item_id", "v", how, broadcast_bytes)


def predict(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
            broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Usable ratings whose user and item both have factors, with
    ``prediction = Σ u_j·v_j`` in double. A pair rated k times gives k rows."""
    joined = attach_factors(usable(ratings).select(*RATING_COLUMNS), user_factors,
                            item_factors, "inner", broadcast_bytes)
    return joined.select(*RATING_COLUMNS, array_dot(F.col("u"), F.col("v")).alias("prediction"))


def pair_moments(labelled: DataFrame, label: str) -> DataFrame:
    """One row per (label, user, item): k rows, Σ rating, the squared deviations from the
    mean rating, and the largest absolute rating.

    Most pairs have one row, so summing up before the shuffle would only hold all rows of a task
    in memory. Rows are dealt by pair first, to as many tasks as their number asks for.
    """
    r = F.col("rating")
    rows = labelled.select(label, "user_id", "item_id", "rating")
    dealt = rows.repartition(max(8, rows.count() // TASK_ROWS + 1), "user_id", "item_id")
    return dealt.groupBy(label, "user_id", "item_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum(r).alias("sr"),
        (F.var_pop(r) * F.count(F.lit(1))).alias("deviation"), F.max(F.abs(r)).alias("largest"))


def pair_error(prediction: Column) -> Column:
    """Σ (rating − prediction)² from a pair's moments; it is infinite, not NaN, where a rating is."""
    return F.when(F.col("largest") == float("inf"), F.lit(float("inf"))).otherwise(
        F.col("deviation") + F.col("k") * F.pow(F.col("sr") / F.col("k") - prediction, 2))


# Per-label sums produced by evaluate_pairs; derived metrics are computed from them.
_EVAL_SUMS = ("rows", "scored", "pairs", "k_s", "k_k", "sse", "sum_rating",
              "cold_user", "cold_item", "cold_both")


def evaluate_pairs(pairs: DataFrame, label: str, user_factors: DataFrame,
                   item_factors: DataFrame,
                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Score pair moments against a factor model and total them per label.

    Output per label: rows, scored, pairs (scored distinct pairs), ``k_s = Σ k·s``,
    ``k_k = Σ k²``, ``sse = Σ s``, sum_rating and the three cold counts.
    """
    joined = attach_factors(pairs, user_factors, item_factors, "left", broadcast_bytes)
    p = array_dot(F.col("u"), F.col("v"))
    has_u, has_v = F.col("u").isNotNull(), F.col("v").isNotNull()
    scored = has_u & has_v
    per_pair = joined.select(
        label, "k", "sr", scored.alias("scored"), pair_error(p).alias("s"),
        (~has_u & has_v).alias("cu"), (has_u & ~has_v).alias("ci"), (~has_u & ~has_v).alias("cb"))
    k = F.col("k")
    sc = F.col("scored")
    return per_pair.groupBy(label).agg(
        F.sum(k).alias("rows"),
        F.sum(F.when(sc, k).otherwise(0)).alias("scored"),
        F.count(F.when(sc, F.lit(1))).alias("pairs"),
        F.sum(F.when(sc, k * F.col("s"))).alias("k_s"),
        F.sum(F.when(sc, k * k)).alias("k_k"),
        F.sum(F.when(sc, F.col("s"))).alias("sse"),
        F.sum("sr").alias("sum_rating"),
        F.sum(F.when(F.col("cu"), k).otherwise(0)).alias("cold_user"),
        F.sum(F.when(F.col("ci"), k).otherwise(0)).alias("cold_item"),
        F.sum(F.when(F.col("cb"), k).otherwise(0)).alias("cold_both"))


def complete_labels(totals: DataFrame, label: str, labels: Sequence) -> DataFrame:
    """Give every expected label a row, with zero counts where it had no rows.

    ``totals`` holds at most one row per label, so the label list joined to it
    is a tiny, fixed-size dimension.
    """
    spark = totals.sparkSession
    dim = spark.createDataFrame([(x,) for x in labels], [label])
    # totals has at most one row per label, so broadcasting it is bounded
    filled = dim.join(F.broadcast(totals), label, "left")
    return filled.select(label, *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                  if c not in ("k_s", "k_k", "sse", "sum_rating") else F.col(c)
                                  for c in _EVAL_SUMS])


def pair_weighted_rmse(k_s: Column, k_k: Column, scored: Column) -> Column:
    """``sqrt(Σ k·s / Σ k²)``: what joining every prediction of a pair to every
    rating of it gives; equal to the row RMSE when no pair repeats. Null when
    nothing is scored."""
    return F.when(scored > 0, F.sqrt(k_s / k_k))


def row_rmse(sse: Column, scored: Column) -> Column:
    """Ordinary RMSE over scored rows; null when nothing is scored."""
    return F.when(scored > 0, F.sqrt(sse / scored))


def evaluate_model(labelled: DataFrame, label: str, user_factors: DataFrame,
                   item_factors: DataFrame, labels: Sequence | None = None,
                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Pair moments of labelled usable ratings scored per label; see evaluate_pairs.

    With ``labels`` every listed label appears, zero-filled.
    """
    totals = evaluate_pairs(pair_moments(labelled, label), label, user_factors, item_factors,
                            broadcast_bytes)
    if labels is not None:
        totals = complete_labels(totals, label, labels)
    return totals


def split_profile(ratings: DataFrame) -> DataFrame:
    """One row: usable rows, distinct users and items, unusable rows, and the row
    count of every holdout and three-way split, from one scan plus one exact
    distinct-count aggregate."""
    ok = usable_rating(F.col("rating"), F.col("ts"))
    b = ts_bucket(F.col("ts"))
    hold, three = holdout_split(b), three_way_split(b)
    grouped = (ratings.select("user_id", "item_id", ok.alias("ok"), hold.alias("h"),
                              three.alias("t"))
               .groupBy("ok", "user_id", "item_id", "h", "t").agg(F.count(F.lit(1)).alias("m")))
    m, okc = F.col("m"), F.col("ok")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, m)), F.lit(0)).cast("bigint")

    return grouped.agg(
        rows_where(okc).alias("num_ratings"),
        F.countDistinct(F.when(okc, F.col("user_id"))).cast("bigint").alias("num_users"),
        F.countDistinct(F.when(okc, F.col("item_id"))).cast("bigint").alias("num_items"),
        rows_where(~okc).alias("unusable_rows"),
        rows_where(okc & (F.col("h") == "train")).alias("holdout_train"),
        rows_where(okc & (F.col("h") == "test")).alias("holdout_test"),
        rows_where(okc & (F.col("t") == "train")).alias("three_train"),
        rows_where(okc & (F.col("t") == "validation")).alias("three_validation"),
        rows_where(okc & (F.col("t") == "test")).alias("three_test"),
        rows_where(okc & (F.col("t") == "unused")).alias("three_unused"))
