"""Line rules on hand-made lines, including malformed ones."""

from __future__ import annotations

import pytest

from trainyard.plans import text_jobs as TJ
from trainyard.sources import text_readers as T
from trainyard.sources.text_readers import BadLineError


def _lines(spark, dataset, lines, file=None):
    if file is None:
        return spark.createDataFrame([(i, dataset, s) for i, s in enumerate(lines)],
                                     "line_id bigint, dataset string, line string")
    return spark.createDataFrame([(i, dataset, file, s) for i, s in enumerate(lines)],
                                 "line_id bigint, dataset string, file string, line string")


@pytest.mark.parametrize("line,ok", [
    ("1,2 3", True), ("1,2 3 ", True), ("1,2 3,ignored", True), ("1,NaN 1e5 -Infinity", True),
    ("", False), ("1, 2 3", False), ("1,2  3", False), ("label,features", False), ("1", False),
    ("1,2 3\r", True), ("1,2 3 \r", False),
])
def test_dense_line_rules(spark, line, ok):
    v = T.validate_point_lines(_lines(spark, "d", [line])).first()
    assert v.valid is ok, v.reason


def test_dense_strict_read_fails_whole(spark):
    with pytest.raises(BadLineError):
        T.read_dense_points(_lines(spark, "d", ["1,2 3", ""]), "d")
    rows = T.read_dense_points(_lines(spark, "d", ["1,2 3 ", "2,4 5,x"]), "d").collect()
    assert [r.features for r in rows] == [[2.0, 3.0], [4.0, 5.0]]


@pytest.mark.parametrize("line,status", [
    ("1 1:2 3:1", "valid"), ("", "skipped"), ("  # note", "skipped"), ("0", "valid"),
    ("1 0:2", "invalid"), ("1 3:1 2:1", "invalid"), ("1 2:1 2:3", "invalid"),
    ("1 1:2 # trailing", "invalid"), ("1  1:2   4:1:extra ", "valid"), ("x 1:1", "invalid"),
    ("1 1:", "invalid"),
])
def test_libsvm_line_rules(spark, line, status):
    assert T.validate_libsvm_lines(_lines(spark, "s", [line])).first().status == status


def test_libsvm_read_width_and_zero_based(spark):
    rows = T.read_libsvm(_lines(spark, "s", ["# c", "1 1:2 7:1", "", "0 2:1"]), "s").collect()
    assert [r.indices for r in rows] == [[0, 6], [1]] and {r.num_features for r in rows} == {7}
    with pytest.raises(BadLineError):
        T.read_libsvm(_lines(spark, "s", ["1 1:2", "1 0:2"]), "s")


@pytest.mark.parametrize("line,ok", [
    ("1::2::3.5::17", True), ("1::2::3.5::17::extra", True), ("1::2::+4::17::", True),
    ("1::2::NaN::17", True), ("1::2::3.5", False), ("1::::3.5::17", False), ("", False),
    ("userId::movieId::rating::timestamp", False), ("1::2::3.5::17\r", False),
    ("1::2.0::3::17", False), ("1::2147483648::3::17", False), ('"1"::2::3::17', False),
    ("1,2,3,17", False),
])
def test_rating_line_rules(spark, line, ok):
    v = T.validate_rating_lines(_lines(spark, "x-1m", [line], "ratings.dat")).first()
    assert v.valid is ok and v.chosen


def test_rating_reader_picks_file_by_name(spark):
    lines = spark.createDataFrame(
        [(0, "cinema-10m", "ratings.csv", "1,2,3.5,17"), (1, "cinema-10m", "ratings.dat", "bad"),
         (2, "Cinema-1M-eu", "ratings.csv", "4,5,1,-13")],
        "line_id bigint, dataset string, file string, line string")
    assert T.read_rating_dataset(lines, "cinema-10m").count() == 1
    row = T.read_rating_dataset(lines, "Cinema-1M-eu").first()
    assert row.bucket == -3
    with pytest.raises(BadLineError):
        T.read_rating_dataset(lines, "missing-1m")


def test_ingest_is_idempotent(spark, tmp_path):
    lines = spark.createDataFrame(
        [(0, "a-1m", "ratings.dat", "1::2::3::4"), (1, "a-1m", "ratings.dat", ""),
         (2, "a-1m", "ratings.csv", "1,2,3,4"), (3, "b", "ratings.csv", "5,6,2.5,9")],
        "line_id bigint, dataset string, file string, line string")
    lines.write.parquet(str(tmp_path / "t" / "rating_lines.parquet"))
    out = str(tmp_path / "out")
    first = {r.dataset: tuple(r) for r in TJ.ingest_rating_lines(spark, str(tmp_path / "t"), out)
             .collect()}
    again = {r.dataset: tuple(r) for r in TJ.ingest_rating_lines(spark, str(tmp_path / "t"), out)
             .collect()}
    assert first == again
    assert first["a-1m"] == ("a-1m", "ratings.dat", 2, 1, 1)
    assert spark.read.parquet(f"{out}/typed").count() == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_rating_reader_format_and_header_options(spark):
    lines = spark.createDataFrame(
        [(0, "cinema-10m", "ratings.csv", "userId,movieId,rating,timestamp"),
         (1, "cinema-10m", "ratings.csv", "1,2,3.5,17"),
         (2, "cinema-10m", "ratings.dat", "3::4::5::18")],
        "line_id bigint, dataset string, file string, line string")
    with pytest.raises(BadLineError):
        T.read_rating_dataset(lines, "cinema-10m")
    assert T.read_rating_dataset(lines, "cinema-10m", header=True).count() == 1
    assert T.read_rating_dataset(lines, "cinema-10m", file_format="dat").first().item_id == 4


def test_libsvm_dataset_without_a_kept_line(spark):
    lines = _lines(spark, "s", ["# only a comment", ""])
    with pytest.raises(T.BadLineError):
        T.read_libsvm(lines, "s")
    row = T.libsvm_lines_profile(lines).first()
    assert (row.skipped, row.binary_ok, row.classes_ok, row.num_classes) == (2, False, False, None)
    large = T.libsvm_lines_profile(_lines(spark, "s", ["2147483647 1:1"])).first()
    assert (large.classes_ok, large.num_classes) == (False, None)
