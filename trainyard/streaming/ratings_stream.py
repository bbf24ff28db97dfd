"""Structured Streaming versions of the rating jobs.

Each function takes a streaming DataFrame of ratings (``user_id, item_id,
rating, ts``) or rating lines, starts its queries with a checkpoint under
``out_dir``, runs them until the available input is consumed, and returns the
result as a batch DataFrame. Restarting with the same ``out_dir`` resumes from
the checkpoints, so no row is counted or written twice and none is lost.

Exact distinct counts keep the different rows of every batch in a table of their
own. The repeated-pair RMSE keeps one (k, Σe²) entry per (split, user, item) pair in
Spark's state store and logs only the pairs each batch touches. Aggregates whose result is a handful of rows are written whole
on every micro-batch (``complete`` mode through ``foreachBatch``), which
replaces the result table per batch.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.functions.columns import (
    HOLDOUT_SPLITS, THREE_WAY_SPLITS, array_dot, holdout_split, three_way_split, ts_bucket,
    usable_rating)
from trainyard.functions.joins import vectors_fit_broadcast
from trainyard.operators.ratings import RATING_COLUMNS, distinct_rows, pair_weighted_rmse, profile_distinct
from trainyard.sources.text_readers import classify_rating_lines
from trainyard.sources.text_rules import chosen_rating_file

# Factor tables up to this size are broadcast in every micro-batch.
BATCH_BROADCAST_BYTES = 10_000_000

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
ROW_LOG_SCHEMA = f"ok boolean, {RATING_SCHEMA}, m bigint"
RATING_LINE_SCHEMA = "line_id bigint, dataset string, file string, line string"


def file_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1
                ) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _overwrite_sink(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _log_sink(path: str, change: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Writes each batch under its id, which replaces what an earlier attempt of the batch left."""
    def write(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions for queries started inside the block, and
    keep their state in RocksDB, so that rated pairs need not fit in memory.

    A streaming query fixes both when it first starts (later restarts read them from
    the checkpoint); the session settings are put back afterwards.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _complete_to_table(agg: DataFrame, out_dir: str, name: str,
                       state_partitions: int | None = None) -> str:
    path = f"{out_dir}/{name}"
    with _state_partitions(agg.sparkSession, state_partitions):
        q = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(path))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    _run(q)
    return path


def stream_profile(ratings: DataFrame, out_dir: str) -> DataFrame:
    """Usable rows, exact distinct users and items, unusable rows, out-of-range
    values and exact copies, over all micro-batches.

    Each batch adds its different rows, with their numbers of copies, to a log under the batch
    id. Counts of the same row in several batches add up when the log is read.
    """
    spark = ratings.sparkSession
    log_path = f"{out_dir}/row_log"
    spark.createDataFrame([], ROW_LOG_SCHEMA).write.mode("overwrite").parquet(f"{log_path}/batch_id=-1")
    q = (ratings.writeStream.foreachBatch(_log_sink(log_path, distinct_rows))
         .option("checkpointLocation", f"{out_dir}/_checkpoints/rows").trigger(availableNow=True).start())
    _run(q)
    log = spark.read.schema(ROW_LOG_SCHEMA).parquet(log_path)
    return profile_distinct(log.groupBy("ok", *RATING_COLUMNS).agg(F.sum("m").alias("m")))


def stream_split_sizes(ratings: DataFrame, out_dir: str, state_partitions: int | None = None
                       ) -> DataFrame:
    """Rows per holdout and three-way split (plus unusable rows) as ratings arrive."""
    spark = ratings.sparkSession
    ok = usable_rating(F.col("rating"), F.col("ts"))
    b = ts_bucket(F.col("ts"))
    hold = F.when(~ok, F.lit("unusable")).otherwise(holdout_split(b))
    three = F.when(~ok, F.lit("unusable")).otherwise(three_way_split(b))
    tagged = ratings.select(F.explode(F.array(
        F.struct(F.lit("holdout").alias("scheme"), hold.alias("split")),
        F.struct(F.lit("three_way").alias("scheme"), three.alias("split")))).alias("t")).select("t.*")
    agg = tagged.groupBy("scheme", "split").agg(F.count(F.lit(1)).alias("rows"))
    path = _complete_to_table(agg, out_dir, "split_sizes", state_partitions)
    labels = ([("holdout", s) for s in HOLDOUT_SPLITS + ("unusable",)]
              + [("three_way", s) for s in THREE_WAY_SPLITS + ("unusable",)])
    dim = spark.createDataFrame(labels, "scheme string, split string")
    return dim.join(spark.read.parquet(path), ["scheme", "split"], "left").select(
        "scheme", "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def _score_stream(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame
                  ) -> DataFrame:
    def side(factors: DataFrame, key: str, vector: str) -> DataFrame:
        # Every micro-batch would collect and broadcast the table anew, so only small ones are.
        table = factors.select(F.col("id").cast("bigint").alias(key), F.col("features").alias(vector))
        return F.broadcast(table) if vectors_fit_broadcast(table, vector, BATCH_BROADCAST_BYTES) else table.hint("merge")

    users, items = side(user_factors, "user_id", "u"), side(item_factors, "item_id", "v")
    ok = ratings.where(usable_rating(F.col("rating"), F.col("ts")))
    return ok.join(users, "user_id").join(items, "item_id").select(
        *RATING_COLUMNS, array_dot(F.col("u"), F.col("v")).alias("prediction"))


def stream_predictions(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                       out_dir: str) -> DataFrame:
    """Append one prediction per arriving scorable rating to a Parquet table.

    The file sink records committed batches in its own log, so a restart neither
    repeats nor loses a row.
    """
    spark = ratings.sparkSession
    path = f"{out_dir}/predictions"
    q = (_score_stream(ratings, user_factors, item_factors).writeStream.format("parquet")
         .option("path", path).option("checkpointLocation", f"{out_dir}/_checkpoints/predictions")
         .outputMode("append").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(path)


PAIR_LOG_SCHEMA = "split string, user_id bigint, item_id bigint, k bigint, s double"


def stream_rmse(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                out_dir: str, state_partitions: int | None = None) -> DataFrame:
    """Repeated-pair RMSE per holdout split, kept up to date as ratings arrive.

    A streaming aggregation keeps one (k, Σe²) entry per (split, user, item)
    pair in the state store, so a repeat arriving much later still reweights
    its pair. In update mode each micro-batch emits only the pairs it touched;
    they are written under the batch id (replacing an earlier attempt of the
    same batch), so a batch costs work in proportion to its own pairs. The
    result reads that log once and takes each pair's latest entry (its largest
    k, since counts only grow) before summing ``k·s`` and ``k²`` per split.
    """
    spark = ratings.sparkSession
    scored = _score_stream(ratings, user_factors, item_factors)
    pairs = scored.select(holdout_split(ts_bucket(F.col("ts"))).alias("split"), "user_id",
                          "item_id", F.pow(F.col("rating") - F.col("prediction"), 2).alias("e2"))
    state = pairs.groupBy("split", "user_id", "item_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("e2").alias("s"))
    log_path = f"{out_dir}/pair_log"
    spark.createDataFrame([], PAIR_LOG_SCHEMA).write.mode("overwrite").parquet(
        f"{log_path}/batch_id=-1")

    with _state_partitions(spark, state_partitions):
        q = (state.writeStream.outputMode("update").foreachBatch(_log_sink(log_path))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/rmse")
             .trigger(availableNow=True).start())
    _run(q)
    latest = spark.read.parquet(log_path).groupBy("split", "user_id", "item_id").agg(
        F.max("k").alias("k"), F.max_by("s", "k").alias("s"))
    totals = latest.groupBy("split").agg(
        F.sum("k").alias("rows"), F.count(F.lit(1)).alias("pairs"),
        F.sum(F.col("k") * F.col("s")).alias("k_s"), F.sum(F.col("k") * F.col("k")).alias("k_k"))
    dim = spark.createDataFrame([(s,) for s in HOLDOUT_SPLITS], "split string")
    t = dim.join(F.broadcast(totals), "split", "left")
    rows = F.coalesce("rows", F.lit(0))
    return t.select("split", rows.cast("bigint").alias("rows"),
                    F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                    pair_weighted_rmse(F.col("k_s"), F.col("k_k"), rows).alias("rmse"))


def stream_ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load arriving rating lines of each dataset's chosen file into a typed table
    and quarantine bad ones, exactly once across restarts (two file sinks, each
    with its own commit log). Returns per-dataset counts; lines of unchosen files
    are ignored."""
    spark = lines.sparkSession
    # Exploded, as a filter on what was parsed would otherwise parse each line again for every field it reads.
    chosen = classify_rating_lines(lines).where("chosen").withColumn("p", F.explode(F.array("p")))
    typed = chosen.where(F.col("p.valid")).select(
        "line_id", "dataset", "p.user_id", "p.item_id", "p.rating", "p.ts",
        ts_bucket(F.col("p.ts")).alias("bucket"))
    bad = chosen.where(~F.col("p.valid")).select(
        "line_id", "dataset", F.col("line").alias("text"), F.col("p.reason").alias("reason"))
    paths = {}
    for name, df in (("typed", typed), ("quarantine", bad)):
        paths[name] = f"{out_dir}/{name}"
        q = (df.writeStream.format("parquet").option("path", paths[name])
             .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
             .outputMode("append").trigger(availableNow=True).start())
        _run(q)
    # every chosen line lands in exactly one of the two tables
    both = (spark.read.parquet(paths["typed"]).select("dataset", F.lit(1).alias("ok"))
            .unionByName(spark.read.parquet(paths["quarantine"]).select(
                "dataset", F.lit(0).alias("ok"))))
    g = both.groupBy("dataset").agg(F.count(F.lit(1)).alias("lines_read"),
                                    F.sum("ok").alias("rows_loaded"))
    return g.select("dataset", chosen_rating_file(F.col("dataset")).alias("file"),
                    F.col("lines_read").cast("bigint"), F.col("rows_loaded").cast("bigint"),
                    (F.col("lines_read") - F.col("rows_loaded")).cast("bigint")
                    .alias("lines_quarantined"))
