"""Recommendations, similar titles and vectors for newcomers."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.oracle import assert_matches
from trainyard.operators import recommend
from trainyard.plans import recommend_jobs
from trainyard.sources.tables import read_table

VECTORS = "id bigint, features array<double>"


@pytest.mark.parametrize("name", ["recommend_top_k", "similar_titles", "ranking_report"])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, data_root, name, size):
    tables = os.path.join(data_root, size)
    assert_matches(getattr(recommend_jobs, name)(spark, tables), name, tables)


def test_matches_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "QUERY_BLOCK", 7)
    monkeypatch.setattr(recommend, "CANDIDATE_BLOCK", 5)
    r = np.random.default_rng(1)
    queries, candidates = (r.integers(-2, 3, (n, 3)).astype(float) for n in (30, 40))
    barred = {(int(q), int(c)) for q, c in r.integers(0, 30, (200, 2))} | {(3, c) for c in range(38)}
    frame = lambda m: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], VECTORS)
    found = recommend.best_matches(frame(queries), frame(candidates),
                                   spark.createDataFrame(sorted(barred), "query_id bigint, id bigint"), 4)
    expected = []
    for q, vector in enumerate(queries):
        ranked = sorted((-float(vector @ c), i) for i, c in enumerate(candidates) if (q, i) not in barred)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(ranked[:4], 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(row[0] == 3 for row in expected) == 2


def test_no_candidates_and_odd_vectors(spark):
    odd = [(1, None), (2, [1.0]), (3, [1.0, None]), (4, [1.0, float("nan")]), (5, [0.0, 0.0]), (6, [3e-200, 4e-200])]
    valid = recommend.valid_vectors(spark.createDataFrame(odd, VECTORS), 2)
    assert sorted(row["id"] for row in valid.collect()) == [5, 6]
    unit = recommend.unit_vectors(valid).collect()
    assert [row["id"] for row in unit] == [6] and unit[0]["features"] == pytest.approx([0.6, 0.8])
    none = spark.createDataFrame([], "query_id bigint, id bigint")
    assert recommend.best_matches(valid, valid.where("id < 0"), none, 3).count() == 0
    empty = recommend.ranking_quality(spark.createDataFrame([], "query_id bigint, rank int, id bigint"), none, 3).first()
    assert tuple(empty) == (0, 0, 0, None, None, None)


def test_new_vectors_solve_their_ratings(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    rows = recommend_jobs.fold_in_cold_start(spark, tables, out_dir=str(tmp_path / "new")).toPandas()
    ratings = read_table(spark, tables, "ratings").toPandas().dropna(subset=["rating", "ts"])
    ratings = ratings[np.isfinite(ratings["rating"])]
    given = {side: {r["id"]: np.array(r["features"], float) for r in read_table(spark, tables, f"{side}_factors").collect()}
             for side in ("user", "item")}
    solved = 0
    for side, other in (("user", "item"), ("item", "user")):
        new = ratings[~ratings[f"{side}_id"].isin(given[side]) & ratings[f"{other}_id"].isin(given[other])]
        got = rows[rows["side"] == side].sort_values("factor_idx").groupby("id")
        assert set(got.groups) == set(new[f"{side}_id"])
        for key, mine in new.groupby(f"{side}_id"):
            v = np.stack([given[other][i] for i in mine[f"{other}_id"]])
            exact = np.linalg.solve(v.T @ v + 0.1 * len(mine) * np.eye(8), v.T @ mine["rating"].to_numpy())
            assert got.get_group(key)["value"].to_numpy() == pytest.approx(exact, rel=1e-6, abs=1e-9)
            assert set(got.get_group(key)["ratings_used"]) == {len(mine)}
            solved += 1
        assert spark.read.parquet(str(tmp_path / "new" / f"{side}_factors.parquet")).count() == got.ngroups
    assert solved > 0


def test_quick_products_lose_no_match(spark):
    """Equal scores after rounding, very long and very short vectors, over several tiles of one block."""
    r = np.random.default_rng(5)
    queries, candidates = r.normal(size=(300, 3)).round(3), r.normal(size=(5000, 3)).round(3)
    queries[:3] *= [[1e-9], [1e9], [0]]
    frame = lambda m: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], VECTORS)
    barred = spark.range(5000).selectExpr("7L query_id", "id").where("id >= 4")
    found = recommend.best_matches(frame(queries), frame(candidates), barred, 5).toPandas().sort_values(["query_id", "rank"])
    scores = recommend._rounded(np.einsum("ij,kj->ik", queries, candidates))
    expected = [np.lexsort((np.arange(5000), -row))[:5].tolist() for row in scores]
    expected[7] = np.lexsort((np.arange(4), -scores[7][:4])).tolist()
    assert found.groupby("query_id")["id"].agg(list).tolist() == expected


def test_groups_without_a_match_are_skipped():
    r = np.random.default_rng(3)
    y = r.normal(size=(60_000, 4))
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    order, starts = recommend._neighbours(y)
    assert sorted(order) == list(range(len(y))) and np.diff(starts).max() <= recommend._GROUP
    x, y = y[:100].astype(np.float32), y[order].astype(np.float32)
    highest, products = recommend._highest_products(x, y, starts), y @ x.T
    assert (np.maximum.reduceat(products, starts[:-1]) <= highest + 1e-5).all()
    tenth = np.sort(products, axis=0)[-10]
    assert (highest >= tenth).mean() < 0.2
