"""Readers, validators and profiles over text lines held as ``(line_id, dataset, [file,] line)``.

Strict readers check a dataset with one aggregate before returning its rows,
and raise :class:`BadLineError` naming the first bad line, so a job never sees
part of a broken file. Validators and profiles classify every line instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.functions.columns import ts_bucket
from trainyard.sources.text_rules import (
    chosen_rating_file, parse_dense_lines, parse_libsvm_lines, parse_rating_line, rating_separator)


class BadLineError(ValueError):
    """A strict read met a line its format rules reject (or no line at all)."""


def _check_strict(parsed: DataFrame, ok: F.Column, what: str) -> dict:
    stats = parsed.agg(F.count(F.lit(1)).alias("lines"),
                       F.count(F.when(~ok, 1)).alias("bad"),
                       F.min(F.when(~ok, F.col("line_id"))).alias("first_bad")).first()
    if stats["lines"] == 0:
        raise BadLineError(f"{what}: no lines")
    if stats["bad"]:
        raise BadLineError(f"{what}: {stats['bad']} bad line(s), first at line_id {stats['first_bad']}")
    return stats.asDict()


# ---------------------------------------------------------------- ratings

def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its dataset's chosen file, whether it is that file, and its
    parse under its own file's separator."""
    chosen = chosen_rating_file(F.col("dataset"))
    return lines.select("line_id", "dataset", "file", "line",
                        (F.col("file") == chosen).alias("chosen"),
                        parse_rating_line(F.col("line"), F.col("file")).alias("p"))


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Every rating line: chosen by its dataset's reader or not, valid under its own
    file's separator or not, and a short reason when not."""
    c = classify_rating_lines(lines)
    return c.select("line_id", "dataset", "file", "chosen", F.col("p.valid").alias("valid"),
                    F.col("p.reason").alias("reason"))


def rating_file(dataset: str, file_format: str = "auto") -> str:
    """Name of the file that holds a dataset's ratings; see read_rating_dataset."""
    if file_format not in ("auto", "dat", "csv"):
        raise ValueError("file_format must be 'auto', 'dat' or 'csv'")
    use_dat = "1m" in dataset if file_format == "auto" else file_format == "dat"
    return "ratings.dat" if use_dat else "ratings.csv"


def read_rating_dataset(lines: DataFrame, dataset: str, file_format: str = "auto",
                        header: bool = False) -> DataFrame:
    """Typed ratings of one dataset from its chosen file; any bad line fails the read.

    ``file_format`` 'auto' picks ``ratings.dat`` ('::') when the dataset name
    contains '1m' and ``ratings.csv`` (',') otherwise; 'dat' or 'csv' force one.
    ``header=True`` skips the file's first line (lowest line_id).
    Columns: line_id, user_id INT, item_id INT, rating, ts, bucket.
    """
    file = rating_file(dataset, file_format)
    mine = lines.where((F.col("dataset") == dataset) & (F.col("file") == file))
    if header:
        first = mine.agg(F.min("line_id").alias("m")).first()["m"]
        mine = mine.where(F.col("line_id") != first) if first is not None else mine
    parsed = mine.select("line_id", parse_rating_line(F.col("line"), F.lit(file)).alias("p"))
    _check_strict(parsed, F.col("p.valid"), f"rating dataset {dataset!r} ({file})")
    return parsed.select("line_id", "p.user_id", "p.item_id", "p.rating", "p.ts",
                         ts_bucket(F.col("p.ts")).alias("bucket"))


def rating_format_choice(lines: DataFrame) -> DataFrame:
    """Per dataset: the file and separator its reader takes, whether that file has
    lines, and how many lines sit in the other file."""
    chosen = chosen_rating_file(F.col("dataset"))
    g = lines.groupBy("dataset").agg(
        F.count(F.when(F.col("file") == chosen, 1)).alias("mine"),
        F.count(F.when(F.col("file") != chosen, 1)).alias("other"))
    file = chosen_rating_file(F.col("dataset"))
    return g.select("dataset", file.alias("file"), rating_separator(file).alias("separator"),
                    (F.col("mine") > 0).alias("has_file"),
                    F.col("other").cast("bigint").alias("ignored_lines"))


def rating_lines_profile(lines: DataFrame) -> DataFrame:
    """Per (dataset, file): lines, valid, invalid and blank lines, distinct ids and
    timestamp range of valid lines."""
    c = classify_rating_lines(lines)
    v = F.col("p.valid")
    return c.groupBy("dataset", "file").agg(
        F.first("chosen").alias("chosen"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(v, 1)).cast("bigint").alias("valid"),
        F.count(F.when(~v, 1)).cast("bigint").alias("invalid"),
        F.count(F.when(F.col("line") == "", 1)).cast("bigint").alias("blank"),
        F.countDistinct(F.when(v, F.col("p.user_id"))).cast("bigint").alias("users"),
        F.countDistinct(F.when(v, F.col("p.item_id"))).cast("bigint").alias("items"),
        F.min(F.when(v, F.col("p.ts"))).alias("min_ts"),
        F.max(F.when(v, F.col("p.ts"))).alias("max_ts"))


# ------------------------------------------------------------ dense points

def classify_point_lines(lines: DataFrame) -> DataFrame:
    """Every dense text line with its parse in struct column ``p``."""
    return parse_dense_lines(lines.select("line_id", "dataset", "line"))


def validate_point_lines(lines: DataFrame) -> DataFrame:
    """Every dense text line: valid or not, its feature count, and a short reason."""
    c = classify_point_lines(lines)
    return c.select("line_id", "dataset", F.col("p.valid").alias("valid"),
                    F.col("p.num_features").alias("num_features"), F.col("p.reason").alias("reason"))


def read_dense_points(lines: DataFrame, dataset: str) -> DataFrame:
    """``label,f1 f2 …`` lines of one dataset as labelled arrays; any bad line fails.

    Widths are not compared here. Columns: line_id, label, features, num_features.
    """
    parsed = classify_point_lines(lines.where(F.col("dataset") == dataset))
    _check_strict(parsed, F.col("p.valid"), f"dense dataset {dataset!r}")
    return parsed.select("line_id", "p.label", "p.features", "p.num_features")


def _has_non_finite(values: F.Column) -> F.Column:
    return F.exists(values, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def point_lines_profile(lines: DataFrame) -> DataFrame:
    """Per dataset: valid and invalid lines, distinct widths, and whether a training
    job can run on it (no invalid line, some valid line, one width)."""
    c = classify_point_lines(lines)
    v = F.col("p.valid")
    g = c.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(v, 1)).cast("bigint").alias("valid"),
        F.count(F.when(~v, 1)).cast("bigint").alias("invalid"),
        F.array_sort(F.collect_set(F.when(v, F.col("p.num_features")))).alias("widths"),
        F.count(F.when(v & (_has_non_finite(F.col("p.features"))
                             | _has_non_finite(F.array(F.col("p.label")))), 1))
        .cast("bigint").alias("nan_lines"))
    return g.select("dataset", "lines", "valid", "invalid", "widths",
                    ((F.col("invalid") == 0) & (F.col("valid") > 0) & (F.size("widths") == 1))
                    .alias("trainable"), "nan_lines")


# ------------------------------------------------------------------ LIBSVM

def classify_libsvm_lines(lines: DataFrame) -> DataFrame:
    """Every LIBSVM line with its parse in struct column ``p``."""
    return parse_libsvm_lines(lines.select("line_id", "dataset", "line"))


def validate_libsvm_lines(lines: DataFrame) -> DataFrame:
    """Every LIBSVM line: skipped, valid or invalid, with its largest one-based index
    and pair count when valid."""
    c = classify_libsvm_lines(lines)
    return c.select("line_id", "dataset", F.col("p.status").alias("status"),
                    F.col("p.max_index").alias("max_index"), F.col("p.nnz").alias("nnz"))


def read_libsvm(lines: DataFrame, dataset: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM lines of one dataset as sparse rows; blank and '#' lines skipped. Any
    other bad line fails, and so does a dataset without a line to keep. Width is the largest index over the dataset unless given.

    Columns: line_id, label, indices (zero-based), values, num_features.
    """
    parsed = classify_libsvm_lines(lines.where(F.col("dataset") == dataset)).where(
        F.col("p.status") != "skipped")
    ok = F.col("p.status") == "valid"
    stats = parsed.agg(F.count(F.lit(1)).alias("lines"),
                       F.count(F.when(~ok, 1)).alias("bad"),
                       F.min(F.when(~ok, F.col("line_id"))).alias("first_bad"),
                       F.max("p.max_index").alias("width")).first()
    if stats["bad"]:
        raise BadLineError(f"libsvm dataset {dataset!r}: {stats['bad']} bad line(s), "
                           f"first at line_id {stats['first_bad']}")
    if not stats["lines"]:
        raise BadLineError(f"libsvm dataset {dataset!r} has no lines")
    width = num_features if num_features is not None else int(stats["width"] or 0)
    return parsed.select("line_id", "p.label", "p.indices", "p.values",
                         F.lit(width).cast("int").alias("num_features"))


def libsvm_lines_profile(lines: DataFrame) -> DataFrame:
    """Per dataset: skipped, valid and invalid lines, width, label set, and whether
    the binary or the K-class job may run on it."""
    c = classify_libsvm_lines(lines)
    st = F.col("p.status")
    g = c.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(st == "skipped", 1)).cast("bigint").alias("skipped"),
        F.count(F.when(st == "valid", 1)).cast("bigint").alias("valid"),
        F.count(F.when(st == "invalid", 1)).cast("bigint").alias("invalid"),
        F.coalesce(F.max("p.max_index"), F.lit(0)).cast("int").alias("num_features"),
        F.array_sort(F.collect_set(F.col("p.label"))).alias("labels"))
    labels = F.col("labels")
    top = F.array_max(labels)
    # The largest label for which the number of classes is still an integer.
    integral = F.forall(labels, lambda x: (x >= 0) & (x <= 2147483646) & (x == F.floor(x)))
    classes_ok = (F.col("invalid") == 0) & (F.col("valid") > 0) & integral
    binary_ok = ((F.col("invalid") == 0) & (F.col("valid") > 0)
                 & F.forall(labels, lambda x: (x == 0) | (x == 1)))
    return g.select("dataset", "lines", "skipped", "valid", "invalid", "num_features", "labels",
                    binary_ok.alias("binary_ok"), classes_ok.alias("classes_ok"),
                    F.when(classes_ok, (top + 1).cast("int")).alias("num_classes"))
