"""Join helpers: broadcast only sides whose size has been checked, and cut hot keys of
shuffle joins into pieces."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sides of narrow rows, such as labels or keys, are broadcast up to this many rows.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Tables of vectors up to this size are broadcast; larger ones go through a shuffle join (hot_key_join).
DEFAULT_BROADCAST_BYTES = 150_000_000
# What a row takes in memory besides the values of its vector.
ROW_BYTES = 48


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (one bounded count)."""
    return max_rows > 0 and df.limit(max_rows + 1).count() <= max_rows


def vectors_fit_broadcast(df: DataFrame, vector: str, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the rows of ``df``, each an id and the array ``vector``, take at most
    ``max_bytes`` in memory."""
    size = F.lit(ROW_BYTES) + 8 * F.greatest(F.size(vector), F.lit(0))
    return max_bytes > 0 and (df.agg(F.sum(size.cast("bigint"))).first()[0] or 0) <= max_bytes


def hot_key_join(rows: DataFrame, side: DataFrame, key: str, how: str = "inner",
                 hot_share: float = 0.1) -> DataFrame:
    """Join ``rows`` to a side too large to broadcast, cutting hot keys into pieces.

    A key holding more than ``hot_share`` of one partition's fair share of ``rows`` is
    hot. Its rows are dealt to pieces of about that size, and its side row is repeated
    for each. There are fewer than ``partitions / hot_share`` hot keys, so their list is
    broadcast. ``rows`` is read twice: to count keys and to join. ``side`` must hold at
    most one row per key.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        total = counts.agg(F.sum("_n").alias("t")).first()["t"] or 0
        threshold = max(1.0, total / partitions * hot_share)
        hot = [(r[0], math.ceil(r[1] / threshold)) for r in counts.where(F.col("_n") > threshold).collect()]
    finally:
        counts.unpersist()
    key_type = rows.schema[key].dataType.simpleString()
    pieces = F.broadcast(spark.createDataFrame(hot, f"{key} {key_type}, _pieces int"))
    # The piece follows from the row's content, so a task that runs again deals alike.
    dealt = rows.join(pieces, key, "left").withColumn(
        "_piece", F.coalesce(F.pmod(F.xxhash64(*rows.columns), F.col("_pieces")).cast("int"), F.lit(0)))
    repeated = side.join(pieces, key, "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)))
    return dealt.drop("_pieces").join(repeated.drop("_pieces"), [key, "_piece"], how).drop("_piece")
