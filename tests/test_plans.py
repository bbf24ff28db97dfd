"""Plan shape and model-level properties: no Python UDF or Cartesian product in
the row-scale plans, splits stable under repartitioning, ALS learns a planted
low-rank matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trainyard.functions.columns import keyed_split
from trainyard.operators.ratings import evaluate_model, label_holdout
from trainyard.plans import ratings_jobs as RJ


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [RJ.rating_rmse, RJ.profile_ratings, RJ.rating_split_sizes,
                                 ])
def test_no_python_or_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(RJ.rating_split_sizes(spark, sf0001))
    assert "ReadSchema: struct<rating:double,ts:bigint>" in plan


def test_keyed_split_survives_repartition(spark):
    df = spark.range(2000).withColumn("split", keyed_split(F.col("id")))
    a = {r.id: r.split for r in df.collect()}
    b = {r.id: r.split for r in df.repartition(7).withColumn("split", keyed_split(F.col("id")))
         .collect()}
    assert a == b and 0.55 < sum(v == "train" for v in a.values()) / len(a) < 0.65


def test_model_search_picks_lowest_validation(spark):
    from trainyard.plans import ratings_jobs as RJ

    rng = np.random.default_rng(1)
    u, v = rng.normal(size=(30, 2)), rng.normal(size=(25, 2))
    rows = [(int(i), int(j), float(u[i] @ v[j] + 3), int(rng.integers(0, 10**9)))
            for i in range(30) for j in range(25) if rng.random() < 0.8]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint")
    grid = [(2, 8, 0.01), (2, 8, 5.0), (1, 4, 0.01)]
    res = RJ.grid_search(spark, df, grid)
    cands = res["candidates"]
    assert [c.grid_idx for c in cands] == [0, 1, 2]
    scores = [c.scores["validation"] for c in cands]
    frame = RJ.grid_winner_frame(spark, res).first()
    best = min(range(3), key=lambda i: scores[i])
    assert (frame.rank, frame.iterations, frame.reg) == grid[best]
    assert frame.validation_rmse == scores[best] and frame.test_rmse == cands[best].scores["test"]
    counts = res["counts"]
    assert sum(counts.values()) == len(rows)


def test_unkeyed_split_is_disjoint_and_whole(spark):
    from trainyard.operators.points import random_split

    df = spark.range(1000)
    train, test = random_split(df, 0.6, 0.4, seed=11)
    a = {r.id for r in train.collect()}
    b = {r.id for r in test.collect()}
    assert not (a & b) and len(a | b) == 1000 and 500 < len(a) < 700


def test_als_report_close_to_numpy_als(spark, sf0001):
    from trainyard.operators import ratings as R
    from trainyard.plans import ratings_jobs as RJ

    usable = R.usable(spark.read.parquet(f"{sf0001}/ratings.parquet"))
    rows = usable.select("user_id", "item_id", "rating", "ts").collect()
    train = [r for r in rows if int(math.fmod(r.ts, 10)) < 7]
    test = [r for r in rows if int(math.fmod(r.ts, 10)) >= 7]
    users = sorted({r.user_id for r in train})
    items = sorted({r.item_id for r in train})
    ui, ii = {u: k for k, u in enumerate(users)}, {v: k for k, v in enumerate(items)}
    rank, lam = 8, 0.1
    rng = np.random.default_rng(3)
    uf = rng.normal(size=(len(users), rank))
    vf = rng.normal(size=(len(items), rank))
    by_user = [[] for _ in users]
    by_item = [[] for _ in items]
    for r in train:
        by_user[ui[r.user_id]].append((ii[r.item_id], r.rating))
        by_item[ii[r.item_id]].append((ui[r.user_id], r.rating))

    def solve(fixed, groups):
        out = np.zeros((len(groups), rank))
        for k, obs in enumerate(groups):
            idx = np.array([o[0] for o in obs])
            y = np.array([o[1] for o in obs])
            a = fixed[idx]
            out[k] = np.linalg.solve(a.T @ a + lam * len(obs) * np.eye(rank), a.T @ y)
        return out

    for _ in range(10):
        vf = solve(uf, by_item)
        uf = solve(vf, by_user)
    pairs = {}
    for r in test:
        if r.user_id in ui and r.item_id in ii:
            p = uf[ui[r.user_id]] @ vf[ii[r.item_id]]
            k, s = pairs.get((r.user_id, r.item_id), (0, 0.0))
            pairs[(r.user_id, r.item_id)] = (k + 1, s + (r.rating - p) ** 2)
    exact = math.sqrt(sum(k * s for k, s in pairs.values()) / sum(k * k for k, _ in pairs.values()))
    ours = RJ.als_holdout_report(spark, usable)["counts"]["rmse"]
    assert ours == pytest.approx(exact, rel=0.03)
