"""Jobs over raw text lines: strict readers, validators, profiles, quarantining
ingest, and the rating-model jobs that start from a rating text dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.functions.columns import ts_bucket
from trainyard.plans import ratings_jobs as RJ
from trainyard.session import output_path
from trainyard.sources import ingest as I
from trainyard.sources import text_readers as T
from trainyard.sources.tables import read_table


def _lines(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------------ ratings

def read_rating_dataset(spark: SparkSession, tables_dir: str, dataset: str = "shorts-100k"
                        ) -> DataFrame:
    """Typed ratings of one dataset's chosen file; any bad line fails the read."""
    return T.read_rating_dataset(_lines(spark, tables_dir, "rating_lines"), dataset)


def rating_format_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File and separator each dataset's reader takes, and lines it ignores."""
    return T.rating_format_choice(_lines(spark, tables_dir, "rating_lines"))


def validate_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating line: taken by its reader or not, parsable or not, and why."""
    return T.validate_rating_lines(_lines(spark, tables_dir, "rating_lines"))


def rating_lines_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and file: line counts, distinct ids and timestamp range."""
    return T.rating_lines_profile(_lines(spark, tables_dir, "rating_lines"))


def ingest_rating_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Load every dataset's chosen file into a typed ratings table and quarantine
    bad lines; a rerun replaces both tables, so no line is loaded twice."""
    out_dir = out_dir or output_path(spark, "ingest_rating_lines")
    lines = _lines(spark, tables_dir, "rating_lines")
    chosen = T.classify_rating_lines(lines).where("chosen")
    res = I.write_split(
        chosen, F.col("p.valid"),
        ["line_id", "dataset", "p.user_id", "p.item_id", "p.rating", "p.ts",
         ts_bucket(F.col("p.ts")).alias("bucket")],
        ["line_id", "dataset", F.col("line").alias("text"), F.col("p.reason").alias("reason")],
        out_dir)
    read = chosen.groupBy("dataset", "file").agg(F.count(F.lit(1)).cast("bigint").alias("lines_read"))
    loaded = I.count_by_dataset(res.typed, "rows_loaded")
    quarantined = I.count_by_dataset(res.quarantine, "lines_quarantined")
    return (read.join(loaded, "dataset", "left").join(quarantined, "dataset", "left")
            .select("dataset", "file", "lines_read",
                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.coalesce("lines_quarantined", F.lit(0)).cast("bigint")
                    .alias("lines_quarantined")))


def als_report(spark: SparkSession, tables_dir: str, dataset: str = "shorts-100k", rank: int = 8,
               iterations: int = 10, reg: float = 0.1) -> DataFrame:
    """One explicit ALS fit on a rating text dataset's holdout train split; test
    RMSE with dataset counts. The fitted factors are written as tables."""
    ratings = read_rating_dataset(spark, tables_dir, dataset)
    rep = RJ.als_holdout_report(spark, ratings, rank, iterations, reg,
                                out_dir=output_path(spark, "als_report", dataset))["counts"]
    rep["dataset"] = dataset
    schema = "dataset string, " + RJ.ALS_REPORT_SCHEMA
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(rep[c] for c in cols)], schema)


def als_grid_scores(spark: SparkSession, tables_dir: str, dataset: str = "shorts-100k"
                    ) -> DataFrame:
    """Validation RMSE of all 18 candidates on a rating text dataset."""
    res = RJ.grid_search(spark, read_rating_dataset(spark, tables_dir, dataset))
    return RJ.grid_scores_frame(spark, res["candidates"])


def als_grid_search(spark: SparkSession, tables_dir: str, dataset: str = "shorts-100k"
                    ) -> DataFrame:
    """The 18-candidate model search on a rating text dataset; the winner's
    parameters, validation and test RMSE. All scores are written as a table."""
    res = RJ.grid_search(spark, read_rating_dataset(spark, tables_dir, dataset))
    RJ.write_grid_scores(spark, res, output_path(spark, "als_grid_search", dataset))
    return RJ.grid_winner_frame(spark, res, {"dataset": dataset},
                                "dataset string, " + RJ.GRID_SEARCH_SCHEMA)


# ------------------------------------------------------------- dense points

def read_dense_points(spark: SparkSession, tables_dir: str, dataset: str = "soil_moisture"
                      ) -> DataFrame:
    """Labelled feature arrays of one dense text dataset; any bad line fails."""
    return T.read_dense_points(_lines(spark, tables_dir, "point_lines"), dataset)


def validate_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dense text line: parsable or not, its feature count, and why."""
    return T.validate_point_lines(_lines(spark, tables_dir, "point_lines"))


def point_lines_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dense text dataset: valid and invalid lines, widths, trainable or not."""
    return T.point_lines_profile(_lines(spark, tables_dir, "point_lines"))


def ingest_point_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Typed labelled points from every dense text dataset, bad lines quarantined."""
    out_dir = out_dir or output_path(spark, "ingest_point_lines")
    c = T.classify_point_lines(_lines(spark, tables_dir, "point_lines"))
    res = I.write_split(
        c, F.col("p.valid"),
        ["line_id", "dataset", "p.label", "p.features", "p.num_features"],
        ["line_id", "dataset", F.col("line").alias("text"), F.col("p.reason").alias("reason")],
        out_dir)
    lines = c.groupBy("dataset").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    loaded = res.typed.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("loaded"),
        F.array_sort(F.collect_set("num_features")).alias("widths"))
    quarantined = I.count_by_dataset(res.quarantine, "quarantined")
    return (lines.join(loaded, "dataset", "left").join(quarantined, "dataset", "left")
            .select("dataset", "lines", F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
                    F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
                    F.coalesce("widths", F.array().cast("array<int>")).alias("widths")))


# ------------------------------------------------------------------- LIBSVM

def read_libsvm(spark: SparkSession, tables_dir: str, dataset: str = "tiny_bin") -> DataFrame:
    """Sparse labelled vectors of one LIBSVM text dataset; any bad line fails."""
    return T.read_libsvm(_lines(spark, tables_dir, "libsvm_lines"), dataset)


def validate_libsvm_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every LIBSVM line: skipped, valid or invalid, with its largest index and size."""
    return T.validate_libsvm_lines(_lines(spark, tables_dir, "libsvm_lines"))


def libsvm_lines_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per LIBSVM dataset: line statuses, width, labels, which jobs may run."""
    return T.libsvm_lines_profile(_lines(spark, tables_dir, "libsvm_lines"))


def ingest_libsvm_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Typed sparse vectors from every LIBSVM dataset; comment and blank lines
    skipped, bad lines quarantined; width is the dataset's largest index."""
    out_dir = out_dir or output_path(spark, "ingest_libsvm_lines")
    c = T.classify_libsvm_lines(_lines(spark, tables_dir, "libsvm_lines"))
    widths = c.groupBy("dataset").agg(
        F.coalesce(F.max("p.max_index"), F.lit(0)).cast("int").alias("num_features"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("p.status") == "skipped", 1)).cast("bigint").alias("skipped"))
    kept = c.where(F.col("p.status") != "skipped").join(
        F.broadcast(widths.select("dataset", "num_features")), "dataset")
    res = I.write_split(
        kept, F.col("p.status") == "valid",
        ["line_id", "dataset", "p.label", "p.indices", "p.values", "num_features"],
        ["line_id", "dataset", F.col("line").alias("text"), F.col("p.reason").alias("reason")],
        out_dir)
    loaded = I.count_by_dataset(res.typed, "loaded")
    quarantined = I.count_by_dataset(res.quarantine, "quarantined")
    return (widths.join(loaded, "dataset", "left").join(quarantined, "dataset", "left")
            .select("dataset", "lines", F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
                    "skipped",
                    F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
                    "num_features"))
