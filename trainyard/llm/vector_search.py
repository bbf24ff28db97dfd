"""Exact best inner products, by KD-trees with tight boxes searched best first.

Vectors are cut into shards; each gets a tree by median splits, whose nodes know the least
and greatest value of every component below them. From these follows the highest score
that a node can hold, so a search opens the most promising node first and stops when no node
can beat its k-th best score. Every query first searches its own shard; the k-th score found
there goes with it to all others, which then open few nodes.
"""

from __future__ import annotations

import heapq
import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainyard.session import output_path
from trainyard.sources.tables import read_table

SHARD_ROWS = 1 << 15
LEAF_ROWS = 256
QUERY_BLOCK = 4096
LARGEST = (1 << 63) - 1


def _ranked(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Places by falling score, then by id."""
    if scores.dtype == object:
        return np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i])), int)
    return np.lexsort((ids, -scores))


class BoxTree:
    """A KD-tree over whole-number vectors that answers highest inner products exactly."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._nodes: list[tuple[np.ndarray, np.ndarray, int, int, int, int]] = []
        order = np.arange(len(ids))
        self._build(order, 0, len(order))
        self.ids, self.vectors = ids[order], vectors[order]
        self._largest, self._whole = np.abs(vectors).max(), None

    def _build(self, order: np.ndarray, begin: int, end: int) -> int:
        rows = self.vectors[order[begin:end]]
        low, high = rows.min(0), rows.max(0)
        node = len(self._nodes)
        self._nodes.append((low, high, begin, end, -1, -1))
        widest = int(np.argmax(high - low))
        if end - begin > LEAF_ROWS and high[widest] > low[widest]:
            middle = (end - begin) // 2
            order[begin:end] = order[begin:end][np.argsort(rows[:, widest], kind="stable")]
            left = self._build(order, begin, begin + middle)
            right = self._build(order, begin + middle, end)
            self._nodes[node] = (low, high, begin, end, left, right)
        return node

    def search(self, query: np.ndarray, own: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best (ids, scores) of at least ``least`` among vectors with other ids."""
        if query.dtype != object and float(np.abs(query).max()) * self._largest * len(query) >= 2 ** 52:
            # Sums would be rounded; search the same vectors as Python's whole numbers.
            if self._whole is None:
                self._whole = BoxTree(self.ids, np.array([[int(x) for x in v] for v in self.vectors], object))
            return self._whole.search(np.array([int(x) for x in query], object), own, k, least)
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        bound = lambda node: up @ self._nodes[node][1] + down @ self._nodes[node][0]
        ids, scores = self.ids[:0], self.vectors[:0, :1].ravel()
        open_nodes = [(-bound(0), 0)]
        while open_nodes and -open_nodes[0][0] >= least:
            node = heapq.heappop(open_nodes)[1]
            _, _, begin, end, left, right = self._nodes[node]
            if left >= 0:
                for child in (left, right):
                    if (most := bound(child)) >= least:
                        heapq.heappush(open_nodes, (-most, child))
                continue
            found = self.vectors[begin:end] @ query
            good = (found >= least) & (self.ids[begin:end] != own)
            ids = np.concatenate([ids, self.ids[begin:end][good]])
            scores = np.concatenate([scores, found[good]])
            if len(ids) > k:
                best = _ranked(ids, scores)[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(least, scores.min())
        best = _ranked(ids, scores)
        return ids[best], scores[best]


def whole_components(column: str, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null when the vector is empty or has an unusable one."""
    usable = (F.size(column) > 0) & F.forall(column, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, BoxTree]]:
    """Trees over some rows at a time, one for each length of vector."""
    ids, vectors = [], []

    def built() -> dict[int, BoxTree]:
        by_length: dict[int, list[int]] = {}
        for i, v in enumerate(vectors):
            by_length.setdefault(len(v), []).append(i)
        return {n: BoxTree(np.array([ids[i] for i in rows]), np.stack([vectors[i] for i in rows]))
                for n, rows in by_length.items()}

    for batch in batches:
        ids += batch.column(0).to_pylist()
        vectors += [v.values.to_numpy() for v in batch.column(1)]
        if len(ids) >= SHARD_ROWS:
            yield built()
            ids, vectors = [], []
    if ids:
        yield built()


def _answers(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = ([], [], [])
    for query, ids, scores in found:
        columns[0].extend([query] * len(ids))
        columns[1].extend(ids.tolist())
        columns[2].extend(max(-LARGEST, min(LARGEST, int(s))) for s in scores)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def search_vectors(vectors: DataFrame, is_query: Column, work_dir: str, k: int = 10,
                   id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` marks, the k rows of highest inner product but its own.

    Returns query_id, rank (from 1), vec_id and score; ties go to the lesser id. Components are
    taken as floor(1024 x). Vectors that are null, empty or hold null or non-finite components, and
    rows with a null id, take no part; vectors are compared with those of equal length. Rows that
    repeat an id all take part, though not as answers to that id. Scores beyond 64 bits are
    given as the nearest such number and count as ties. Queries go out in blocks of 4,096 against all rows.
    ``work_dir`` is a new folder that all executors reach.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), whole_components(vector_column).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).where("vector is not null")

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the k-th score of its own shard, below which nothing can count."""
        held = []

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held.append(batch.filter(batch.column(2)))
                yield batch

        for trees in _shards(noted()):
            queries = pa.Table.from_batches(held)
            held.clear()
            ids, rows = queries.column(0).to_pylist(), [v.values.to_numpy() for v in queries.column(1).combine_chunks()]
            least = []
            for own, query in zip(ids, rows, strict=True):
                _, scores = trees[len(query)].search(query, own, k, -np.inf)
                least.append(np.nextafter(float(scores[-1]), -np.inf) if len(scores) == k else -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.list_(pa.float64())),
                                              pa.array(least, pa.float64())], ["id", "vector", "least"])

    usable.mapInArrow(at_home, "id long, vector array<double>, least double").write.parquet(f"{work_dir}/queries")
    queries = spark.read.parquet(f"{work_dir}/queries").toLocalIterator()
    answers = f"{work_dir}/answers"
    spark.createDataFrame([], "query_id long, vec_id long, score long").write.parquet(answers)
    while block := [(q["id"], np.array(q["vector"]), q["least"]) for q in itertools.islice(queries, QUERY_BLOCK)]:
        shipped = spark.sparkContext.broadcast(block)

        def everywhere(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for trees in _shards(batches):
                yield _answers([(own, *trees[len(query)].search(query, own, k, least))
                                for own, query, least in shipped.value if len(query) in trees])

        (usable.select("id", "vector").mapInArrow(everywhere, "query_id long, vec_id long, score long")
         .write.mode("append").parquet(answers))
        shipped.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.parquet(answers).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return search_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0,
                          output_path(spark, "vector_search", uuid.uuid4().hex))
