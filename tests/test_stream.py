"""Streaming jobs equal their batch counterparts and resume without double counting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trainyard.operators import ratings as R
from trainyard.streaming import ratings_stream as S


@pytest.fixture()
def chunked(spark, sf0001, tmp_path):
    src = str(tmp_path / "in")
    (spark.read.parquet(os.path.join(sf0001, "ratings.parquet"))
     .withColumn("_p", F.monotonically_increasing_id()).repartitionByRange(4, "_p")
     .drop("_p").write.parquet(src))
    return src


def test_profile_and_restart(spark, sf0001, chunked, tmp_path):
    out = str(tmp_path / "out")
    batch = R.profile(spark.read.parquet(os.path.join(sf0001, "ratings.parquet"))).first()
    first = S.stream_profile(S.file_stream(spark, chunked, S.RATING_SCHEMA), out).first()
    again = S.stream_profile(S.file_stream(spark, chunked, S.RATING_SCHEMA), out).first()
    assert tuple(first) == tuple(batch) == tuple(again)


def test_rmse_matches_batch(spark, sf0001, chunked, tmp_path):
    users = spark.read.parquet(os.path.join(sf0001, "user_factors.parquet"))
    items = spark.read.parquet(os.path.join(sf0001, "item_factors.parquet"))
    ratings = spark.read.parquet(os.path.join(sf0001, "ratings.parquet"))
    batch = {r.split: r for r in R.evaluate_model(R.label_holdout(ratings), "split", users, items,
                                                  ["train", "test"]).collect()}
    got = {r.split: r for r in S.stream_rmse(S.file_stream(spark, chunked, S.RATING_SCHEMA),
                                             users, items, str(tmp_path / "o")).collect()}
    for split, b in batch.items():
        assert got[split].rows == b.scored
        assert got[split].rmse == pytest.approx((b.k_s / b.k_k) ** 0.5, rel=1e-9)
    preds = S.stream_predictions(S.file_stream(spark, chunked, S.RATING_SCHEMA), users, items,
                                 str(tmp_path / "p"))
    assert preds.count() == R.predict(ratings, users, items).count()


def test_copies_in_several_batches_add_up(spark, tmp_path):
    """Batches keep different rows, not an entry of state for each id of each rating."""
    rows = [(1, 7, 4.0, 10), (1, 7, 4.0, 10), (2, 7, 0.0, 11), (3, 8, None, 12), (4, 9, 9.0, 13)]
    later = [(1, 7, 4.0, 10), (2, 7, -0.0, 11), (2, 8, 3.0, 11), (3, 8, None, 12)]
    for part, chunk in enumerate((rows, later)):
        spark.createDataFrame(chunk, S.RATING_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"in/part={part}"))
    out = tmp_path / "out"
    found = S.stream_profile(S.file_stream(spark, str(tmp_path / "in/*"), S.RATING_SCHEMA), str(out)).first()
    assert tuple(found) == (7, 3, 3, 2, 3, 3)
    assert not list(out.glob("_checkpoints/*/state"))
    assert spark.read.parquet(str(out / "row_log")).count() == 8


def test_arriving_lines_are_parsed_before_they_are_filtered(spark, tmp_path, monkeypatch, capsys):
    """A filter that repeats the parser's expressions takes several times as long as the parser."""
    lines = [(1, "films", "ratings.csv", "1,2,4.5,77"), (2, "films", "ratings.csv", "1,2,high,77"), (3, "films", "ratings.dat", "1::2::3::4")]
    spark.createDataFrame(lines, S.RATING_LINE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in"))
    queries, run = [], S._run
    monkeypatch.setattr(S, "_run", lambda query: queries.append(query) or run(query))
    found = S.stream_ingest_lines(S.file_stream(spark, str(tmp_path / "in"), S.RATING_LINE_SCHEMA), str(tmp_path / "out"))
    assert [tuple(row) for row in found.collect()] == [("films", "ratings.csv", 2, 1, 1)]
    capsys.readouterr()
    for query in queries:
        query.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter " in line]
    assert len(filters) >= 2 and not any("RLIKE" in line for line in filters)
