"""Rating jobs against DuckDB statements of the same results, plus hand cases."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from trainyard.operators import ratings as R
from trainyard.plans import ratings_jobs as J

CASES = [
    (J.profile_ratings, "ratings_profile"),
    (J.bucket_ratings, "timestamp_bucket"),
    (J.holdout_ratings, "holdout_split"),
    (J.three_way_ratings, "three_way_split"),
    (J.rating_split_sizes, "split_sizes"),
    (J.rating_pair_repeats, "rating_pair_repeats"),
    (J.predict_given_factors, "predict_ratings"),
    (J.cold_rating_counts, "cold_rating_counts"),
    (J.rating_rmse, "rating_rmse"),
    (J.rating_rmse_rows, "rating_rmse_rows"),
    (J.rating_rmse_by_split, "rating_rmse_by_split"),
    (J.rating_rmse_by_bucket, "rating_rmse_by_bucket"),
    (J.write_rating_predictions, "write_rating_predictions"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[1] for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_matches(job(spark, odd), sql, odd)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint")


def test_buckets_and_splits_small(spark):
    df = _ratings(spark, [(1, 1, 3.0, t) for t in range(100, 110)] + [(1, 1, 3.0, -13)])
    hold = {r.ts: r.split for r in R.label_holdout(df).collect()}
    assert sum(v == "train" for v in hold.values()) == 8 and hold[-13] == "train"
    three = [r.split for r in R.label_three_way(df).where("ts >= 100").orderBy("ts").collect()]
    assert three.count("train") == 6 and three.count("validation") == 2
    assert three[8] == "unused" and three[9] == "test"
    assert R.with_bucket(df).where("ts = -13").first().bucket == -3


def test_cold_pairs_dropped(spark):
    users = spark.createDataFrame([(1, [1.0, 2.0])], "id bigint, features array<float>")
    items = spark.createDataFrame([(1, [3.0, 0.5])], "id bigint, features array<float>")
    df = _ratings(spark, [(1, 1, 4.0, 1), (9, 1, 4.0, 1), (1, 9, 4.0, 1)])
    out = R.predict(df, users, items).collect()
    assert len(out) == 1 and out[0].prediction == pytest.approx(4.0)
    t = R.evaluate_model(R.label_holdout(df), "split", users, items, ["train", "test"])
    row = {r.split: r for r in t.collect()}["train"]
    assert (row.scored, row.cold_user, row.cold_item, row.cold_both) == (1, 1, 1, 0)


def test_repeated_pair_weighting(spark):
    users = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "id bigint, features array<float>")
    items = spark.createDataFrame([(1, [3.0]), (2, [2.0])], "id bigint, features array<float>")
    # pair A rated 4 and 5 (predicted 3), pair B rated 2 (predicted 2)
    df = _ratings(spark, [(1, 1, 4.0, 1), (1, 1, 5.0, 1), (2, 2, 2.0, 1)])
    t = R.evaluate_model(R.label_holdout(df), "split", users, items, ["train"]).first()
    assert math.sqrt(t.k_s / t.k_k) == pytest.approx(math.sqrt(2))
    assert math.sqrt(t.sse / t.scored) == pytest.approx(math.sqrt(5 / 3))


def test_empty_split_gives_null_metric(spark):
    users = spark.createDataFrame([(1, [1.0])], "id bigint, features array<float>")
    df = _ratings(spark, [(1, 1, 4.0, 1)])
    t = R.evaluate_model(R.label_holdout(df), "split", users, users, ["train", "test"])
    row = {r.split: r for r in t.collect()}["test"]
    assert row.scored == 0 and row.k_s is None


def test_profile_counts_copies_and_range(spark):
    df = _ratings(spark, [(1, 1, 3.0, 5), (1, 1, 3.0, 5), (2, 1, 10.0, 5), (2, 2, None, 5),
                          (3, 2, float("nan"), 7)])
    p = R.profile(df).first()
    assert p == Row(num_ratings=4, num_users=3, num_items=2, unusable_rows=1, out_of_range=2,
                    exact_copies=1)


def test_approx_profile_within_five_percent(spark, sf001):
    exact = J.profile_ratings(spark, sf001).first()
    approx = J.approx_profile_ratings(spark, sf001).first()
    assert approx.num_ratings == exact.num_ratings
    assert approx.approx_users == pytest.approx(exact.num_users, rel=0.05)
    assert approx.approx_items == pytest.approx(exact.num_items, rel=0.05)


def test_three_way_sixty_twenty_twenty(spark):
    df = _ratings(spark, [(1, 1, 3.0, t) for t in range(100, 110)])
    splits = [r.split for r in R.label_three_way(df, test_from=8).orderBy("ts").collect()]
    assert splits.count("test") == 2 and "unused" not in splits


def test_prediction_writes_replace_earlier_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "preds")
    first = {r.split: (r.rows_written, r.pairs)
             for r in J.write_rating_predictions(spark, sf0001, out).collect()}
    again = {r.split: (r.rows_written, r.pairs)
             for r in J.write_rating_predictions(spark, sf0001, out).collect()}
    assert first == again and sum(v[0] for v in first.values()) == \
        J.predict_given_factors(spark, sf0001).count()


def test_shuffle_join_with_hot_keys_equals_broadcast(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    users = spark.read.parquet(f"{sf001}/user_factors.parquet")
    items = spark.read.parquet(f"{sf001}/item_factors.parquet")
    small = sorted(tuple(r) for r in R.predict(ratings, users, items).collect())
    split = sorted(tuple(r) for r in R.predict(ratings, users, items, broadcast_bytes=0).collect())
    assert small == split
    a = {r.split: tuple(r) for r in R.evaluate_model(R.label_holdout(ratings), "split", users,
                                                     items, ["train", "test"]).collect()}
    b = {r.split: tuple(r) for r in R.evaluate_model(R.label_holdout(ratings), "split", users,
                                                     items, ["train", "test"],
                                                     broadcast_bytes=0).collect()}
    for k in a:
        assert a[k][:4] == b[k][:4] and a[k][8:] == b[k][8:]
        assert a[k][4] == pytest.approx(b[k][4], rel=1e-9)


def test_squared_errors_of_large_and_infinite_ratings(spark):
    ratings = spark.createDataFrame([("a", 1, 1, 1e9), ("a", 1, 1, 1e9 + 2), ("b", 1, 1, float("inf"))],
                                    "split string, user_id long, item_id long, rating double")
    users = spark.createDataFrame([(1, [1e9])], "id long, features array<double>")
    items = spark.createDataFrame([(1, [1.0])], "id long, features array<double>")
    found = {r["split"]: r["sse"] for r in R.evaluate_model(ratings, "split", users, items).collect()}
    assert found == {"a": 4.0, "b": float("inf")}


def test_pairs_are_summed_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(R, "TASK_ROWS", 100)
    rows = spark.range(4000).selectExpr("'a' split", "id % 50 user_id", "id % 1000 item_id", "double(id % 5) rating")
    pairs = R.pair_moments(rows, "split").withColumn("task", F.spark_partition_id()).toPandas()
    assert len(pairs) == 1000 and set(pairs["k"]) == {4}
    assert pairs["task"].nunique() > 30 and pairs.groupby("task")["k"].sum().max() < 300
