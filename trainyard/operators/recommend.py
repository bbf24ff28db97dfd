"""Best matches between factor vectors, and vectors for users and titles without one.

The search compares all queries with all candidates in blocks: each task holds one block
of queries, one of candidates and the pairs among them that may not match, and returns
its best few. Memory per task is set by the block sizes, whatever the tables hold. Within a
block, candidates lie in small groups of neighbours, and a query skips all groups that are too far
away to hold one of its best. A quick product in single precision leaves only the pairs that may
still be among the best; these are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainyard.functions.columns import all_finite, is_finite
from trainyard.functions.joins import DEFAULT_BROADCAST_BYTES
from trainyard.operators.ratings import join_factors

QUERY_BLOCK = 32_768
CANDIDATE_BLOCK = 500_000
# Queries compared at a time, and candidates in a group of neighbours.
_PART = 4096
_GROUP = 1024
# Pairs that wait for their exact score.
_WAITING = 2_000_000
FACTORS = 8


def valid_vectors(factors: DataFrame, width: int = FACTORS) -> DataFrame:
    """``id, features`` in double, of the vectors with ``width`` finite values."""
    rows = factors.select(F.col("id").cast("bigint"), F.col("features").cast("array<double>"))
    return rows.where((F.size("features") == width) & all_finite(F.col("features")))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """The vectors scaled to length 1; all-zero vectors have no direction and go."""
    largest = F.array_max(F.transform("features", F.abs))
    # Dividing by the largest value first keeps squares of extreme values in range.
    scaled = vectors.select("id", F.transform("features", lambda v: v / largest).alias("features"), largest.alias("_l"))
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, v: acc + v * v))
    return scaled.where("_l > 0").select("id", F.transform("features", lambda v: v / length).alias("features"))


def _rounded(scores: np.ndarray) -> np.ndarray:
    """To six decimals. Halves round away from zero, as SQL rounds; adding 0 turns -0 into 0."""
    return np.copysign(np.floor(np.abs(scores) * 1e6 + 0.5), scores) / 1e6 + 0.0


def _scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in single precision with values from -1 to 1, and what each was divided by."""
    largest = np.abs(vectors).max(1)
    largest[largest == 0] = 1
    return (vectors / largest[:, None]).astype(np.float32), largest


def _best_few(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each query, sorted by query, then best first."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query) < k]


def _neighbours(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows of ``y`` that puts neighbours into groups, and where the groups begin and end."""
    groups = [np.arange(len(y))]
    while len(groups[-1]) > _GROUP:
        halves = []
        for group in groups:
            values = y[group]
            middle = len(group) // 2
            order = np.argpartition(values[:, np.ptp(values, axis=0).argmax()], middle)
            halves += [group[order[:middle]], group[order[middle:]]]
        groups = halves
    return np.concatenate(groups), np.cumsum([0, *map(len, groups)])


def _highest_products(x: np.ndarray, y: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group of ``y`` and each row of ``x``, a number that no product of theirs exceeds.

    Each group lies in a box. For vectors u of length 1 and v of at most 1, u·v ≤ 1 − |u − v|² / 2, and
    v is no nearer to u than the box is.
    """
    lengths = np.sqrt(np.maximum.reduceat((y * y).sum(1), starts[:-1]))
    safe = np.where(lengths > 0, lengths, 1)[:, None]
    low, high = (edge.reduceat(y, starts[:-1]) / safe for edge in (np.minimum, np.maximum))
    reach = np.sqrt((x * x).sum(1))
    unit = x / np.where(reach > 0, reach, 1)[:, None]
    apart = np.zeros((len(lengths), len(x)), np.float32)
    for column in range(x.shape[1]):
        u = unit[:, column]
        gap = u - np.clip(u, low[:, column, None], high[:, column, None])
        apart += gap * gap
    return (1 - apart / 2) * reach * lengths[:, None]


def _block_matches(k: int):
    def matches(rows: pa.Table) -> pa.Table:
        queries, candidates, barred = (rows.filter(pc.equal(rows["kind"], kind)) for kind in ("query", "candidate", "barred"))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(candidates):
            queries = queries.sort_by("query_id")
            query_ids, ids = queries["query_id"].to_numpy(), candidates["id"].to_numpy()
            x, y = (t["features"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (queries, candidates))
            top = np.abs(y).max() or 1.0
            order, starts = _neighbours(y / top)
            ids, y = ids[order], y[order]
            by_id = np.argsort(ids)
            place = lambda known, wanted, sorter: np.minimum(np.searchsorted(known, wanted, sorter=sorter), len(known) - 1)
            at = place(query_ids, barred["query_id"].to_numpy(), None)
            to = by_id[place(ids, barred["id"].to_numpy(), by_id)]
            known = (query_ids[at] == barred["query_id"].to_numpy()) & (ids[to] == barred["id"].to_numpy())
            at, to = at[known], to[known]
            # Barred pairs by part of the queries, then by place of the candidate.
            by_part = np.lexsort((to, at // _PART))
            at, to = at[by_part], to[by_part]
            quick_x, scale = _scaled(x)
            quick_y = (y / top).astype(np.float32)
            for first in range(0, len(x), _PART):
                part = slice(first, first + _PART)
                closed = slice(*np.searchsorted(at // _PART, [first // _PART, first // _PART + 1]))
                query, match, scores = _best_of_part(x[part], quick_x[part], scale[part] * top, y, quick_y, starts, ids,
                                                     at[closed] - first, to[closed], k)
                found.append((query_ids[query + first], ids[match], scores))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query_id", "id", "score"])

    return matches


def _best_of_part(x: np.ndarray, quick_x: np.ndarray, scale: np.ndarray, y: np.ndarray, quick_y: np.ndarray, starts: np.ndarray,
                  ids: np.ndarray, closed_query: np.ndarray, closed: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best few for some queries: their places, those of their matches, and the scores.

    Each query first sees the most promising group of candidates, then all others that may still
    hold one of its best.
    """
    width = x.shape[1]
    # What single precision, in two products, and rounding to six decimals can hide.
    with np.errstate(all="ignore"):
        slack = 2 * (2e-7 * width * (width + 4) + 2e-6 / scale)
    highest = _highest_products(quick_x, quick_y, starts) + np.float32(4e-7 * width * (width + 4))
    promising = highest.argmax(0)
    lowest = np.finfo(np.float32).min
    best = np.full((len(x), k), lowest, np.float32)
    cut = np.full(len(x), lowest, np.float32)
    closed_ends = np.searchsorted(closed, starts)
    kept = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    waiting, number = [], 0

    def settled() -> tuple[np.ndarray, ...]:
        query, match, quick = (np.concatenate(values) for values in zip(*waiting, strict=True))
        near = quick >= cut[query]
        query, match = query[near], match[near]
        scores = np.append(kept[2], _rounded(np.einsum("ij,ij->i", x[query], y[match])))
        query, match = np.append(kept[0], query), np.append(kept[1], match)
        few = _best_few(query, ids[match], scores, k)
        return query[few], match[few], scores[few]

    # Groups with long vectors first: they soon show what it takes to be among the best.
    order = np.argsort(-highest.mean(1)).tolist()
    for is_first in (True, False):
        for group in order:
            begin, end = starts[group:group + 2].tolist()
            rows = np.flatnonzero(promising == group if is_first else (promising != group) & (highest[group] >= cut))
            if not len(rows):
                continue
            products = quick_x[rows] @ quick_y[begin:end].T
            barred = slice(closed_ends[group], closed_ends[group + 1])
            if barred.start < barred.stop:
                place = np.full(len(x), -1)
                place[rows] = np.arange(len(rows))
                row = place[closed_query[barred]]
                products[row[row >= 0], closed[barred][row >= 0] - begin] = -np.inf
            hit = np.flatnonzero(products.max(1) >= cut[rows])
            if not len(hit):
                continue
            rows, products = rows[hit], products[hit]
            best[rows] = np.partition(np.hstack([best[rows], products]), -k, axis=1)[:, -k:]
            with np.errstate(all="ignore"):
                cut[rows] = np.maximum(best[rows, 0] - slack[rows], lowest)
            row, column = np.nonzero(products >= cut[rows, None])
            waiting.append((rows[row], column + begin, products[row, column]))
            number += len(row)
            if number > _WAITING:
                kept, waiting, number = settled(), [], 0
    return settled() if waiting else kept


def best_matches(queries: DataFrame, candidates: DataFrame, barred: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest dot product for each query.

    ``queries`` and ``candidates`` hold ``id, features`` with vectors of one width and no
    id twice; ``barred`` lists pairs ``query_id, id`` that may not match, without repeats.
    Returns query_id, rank (from 1), id and score, rounded to six decimals. Equal scores
    rank by id. A query with fewer than ``k`` candidates left gets them all.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks = queries.count() // QUERY_BLOCK + 1
    candidate_blocks = candidates.count() // CANDIDATE_BLOCK + 1
    query_block = lambda name: F.pmod(F.xxhash64(name), F.lit(query_blocks)).alias("query_block")
    candidate_block = lambda name: F.pmod(F.xxhash64(name), F.lit(candidate_blocks)).alias("candidate_block")
    every = lambda blocks, name: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias(name)
    # An empty array, as Spark takes quadratic time to hand long runs of null arrays to Python.
    none = F.array()
    rows = queries.select(
        F.lit("query").alias("kind"), F.col("id").alias("query_id"), F.lit(0).cast("bigint").alias("id"), "features",
        query_block("id"), every(candidate_blocks, "candidate_block"),
    ).unionByName(candidates.select(
        F.lit("candidate").alias("kind"), F.lit(0).cast("bigint").alias("query_id"), "id", "features",
        every(query_blocks, "query_block"), candidate_block("id"),
    )).unionByName(barred.select(
        F.lit("barred").alias("kind"), "query_id", "id", none.cast("array<double>").alias("features"),
        query_block("query_id"), candidate_block("id")))
    # A task for each block: they take long for their few bytes.
    rows = rows.repartition(query_blocks * candidate_blocks, "query_block", "candidate_block")
    found = rows.groupBy("query_block", "candidate_block").applyInArrow(
        _block_matches(k), "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def ranking_quality(recommended: DataFrame, liked: DataFrame, k: int) -> DataFrame:
    """One row that judges ranked lists (``query_id, rank, id``) by the distinct pairs
    ``query_id, id`` that were liked: users, liked, hits, and precision, recall and
    normalised discounted gain averaged over the users of ``liked``."""
    gain = lambda rank: F.lit(1.0) / F.log2(rank + F.lit(1.0))
    per_user = liked.join(recommended, ["query_id", "id"], "left").groupBy("query_id").agg(
        F.count("*").alias("liked"), F.count("rank").alias("hits"),
        F.coalesce(F.sum(gain(F.col("rank"))), F.lit(0.0)).alias("gain"))
    best_gain = F.aggregate(F.sequence(F.lit(1), F.least(F.col("liked"), F.lit(k)).cast("int")), F.lit(0.0),
                            lambda acc, rank: acc + gain(rank))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return per_user.agg(
        F.count("*").alias("users"), total("liked"), total("hits"), F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("liked")).alias("recall"), F.avg(F.col("gain") / best_gain).alias("ndcg"))


def _solve(reg: float, width: int):
    upper = np.triu_indices(width)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            normal = np.zeros((len(rows), width, width))
            normal[:, upper[0], upper[1]] = np.stack(rows["products"])
            normal[:, upper[1], upper[0]] = normal[:, upper[0], upper[1]]
            normal += reg * rows["ratings_used"].to_numpy()[:, None, None] * np.eye(width)
            found = np.linalg.solve(normal, np.stack(rows["sums"])[:, :, None])[:, :, 0]
            yield pd.DataFrame({"id": rows["id"], "ratings_used": rows["ratings_used"], "features": list(found)})

    return solve


def fold_in(ratings: DataFrame, side: str, own: DataFrame, others: DataFrame, reg: float = 0.1,
            width: int = FACTORS, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Vectors for the users (``side`` 'user') or titles ('item') that ``own`` lacks.

    Each is the ridge solution over the n ratings whose other side has a vector in
    ``others``: it minimises Σ(r − u·v)² + reg·n·‖u‖², with ``reg`` above 0. Ratings need a
    finite value and a timestamp; repeats count each time. Returns id, ratings_used,
    features. Whoever has no such rating gets no row.
    """
    if reg <= 0:
        raise ValueError("reg must be above 0")
    key, other = ("user_id", "item_id") if side == "user" else ("item_id", "user_id")
    pairs = (ratings.where(is_finite(F.col("rating")) & F.col("ts").isNotNull())
             .join(own.select(F.col("id").alias(key)), key, "left_anti")
             .groupBy(key, other).agg(F.count("*").alias("n"), F.sum("rating").alias("r")))
    v = lambda i: F.col("v")[i]
    known = join_factors(pairs, others, other, "v", "inner", broadcast_bytes)
    sums = known.groupBy(F.col(key).alias("id")).agg(
        F.sum("n").alias("ratings_used"),
        F.array(*[F.sum(F.col("n") * v(i) * v(j)) for i in range(width) for j in range(i, width)]).alias("products"),
        F.array(*[F.sum(F.col("r") * v(i)) for i in range(width)]).alias("sums"))
    return sums.mapInPandas(_solve(reg, width), "id bigint, ratings_used bigint, features array<double>")
