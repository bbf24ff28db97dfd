"""The best documents for each search item by shared words, whole corpora at a time.

Documents are indexed in shards. A shard lists, for each word that some item has, the
documents that hold it and what it adds to their scores. For words that stand next to each
other in an item, ordered from rare to common, it also intersects their lists beforehand and
keeps the most that both add to one document. That is often far less than the sum of what
each adds at most, since the documents where one word counts most tend to lack the other.

A search adds up lists from the rarest word on. The words left over can add no more than the
tightest mix of single and pair bounds. Once that is less than the score of the tenth document,
no new document can get in, and those at hand are dropped as soon as they cannot catch up.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainyard.functions.joins import fits_broadcast
from trainyard.llm.words import TEXT_END, byte_table, checksum_bitmap, cut_words, in_bitmap, word_checksums
from trainyard.session import output_path
from trainyard.sources.tables import read_table

TOP = 10
SHARD_BYTES = 8 << 20
# Items are searched in blocks of two to the power of this.
BLOCK_BITS = 9

# Every character of ASCII but letters and digits parts words.
_TABLE = byte_table(spaces=bytes(b for b in range(128) if not chr(b).isalnum()))
_POSTINGS = "shard long, term string, docs array<long>, counts array<long>"


def _texts_of_terms(texts: pa.Array) -> Iterator[tuple[int, Counter]]:
    """Row and term counts of each text."""
    for row, _, words in cut_words(texts, _TABLE):
        begin = 0
        while begin < len(words):
            end = words.index(TEXT_END, begin)
            yield row, Counter(words[begin:end])
            row, begin = row + 1, end + 1


def item_terms(items: DataFrame) -> DataFrame:
    """Each distinct term of each item of (item, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, terms in _texts_of_terms(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[row].as_py()] * len(terms), pa.int64()),
                     pa.array(list(terms), pa.binary()).cast(pa.string())], ["item", "term"])

    return items.mapInArrow(run, "item long, term string")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """For each shard and term: places of the documents that hold it, and how often they do.

    ``docs`` has the columns (id, text). A row without a term lists the ids of the shard's
    documents in the order of their places, and how many terms each has; documents without
    terms are left out. Terms that no row of ``terms`` has may be missing.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(
        checksum_bitmap(terms.select(F.crc32(F.col("term").cast("binary")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        wanted: dict[bytes, bool] = {}
        lists: dict[bytes, tuple[list, list]] = {}
        ids, sizes, held = [], [], 0

        def built() -> pa.RecordBatch:
            rows = [(None, (ids, sizes)), *lists.items()]
            return pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(rows), pa.int64()), pa.array([t for t, _ in rows], pa.binary()).cast(pa.string()),
                 *(pa.array([r[i] for _, r in rows], pa.list_(pa.int64())) for i in (0, 1))],
                ["shard", "term", "docs", "counts"])

        for batch in batches:
            for row, counts in _texts_of_terms(batch.column(1)):
                if not counts:
                    continue
                new = [t for t in counts if t not in wanted]
                wanted.update(zip(new, in_bitmap(shipped.value, word_checksums(new)).tolist(), strict=True))
                for term, count in counts.items():
                    if wanted[term]:
                        places, times = lists.setdefault(term, ([], []))
                        places.append(len(ids))
                        times.append(count)
                ids.append(batch.column(0)[row].as_py())
                sizes.append(counts.total())
                held += sizes[-1]
                if held >= SHARD_BYTES // 6:
                    yield built()
                    shard, wanted, lists, ids, sizes, held = shard + 1, {}, {}, [], [], 0
        if ids:
            yield built()

    return docs.mapInArrow(run, _POSTINGS)


class ShardLists:
    """Lists of places and impacts by term, with bounds for terms and for pairs of them."""

    def __init__(self, lists: dict[str, tuple[np.ndarray, np.ndarray]], n_docs: int, k: int):
        self.lists, self.n_docs, self.k = lists, n_docs, k
        self.most = {term: int(impacts.max(initial=0)) for term, (_, impacts) in lists.items()}
        self.pairs: dict[tuple[str, str], tuple[int, int]] = {}

    def intersect(self, first: str, second: str) -> None:
        """Store the most that two terms add to one document, and the k-th most they add together."""
        if (first, second) in self.pairs:
            return
        (a, x), (b, y) = self.lists[first], self.lists[second]
        if len(a) > len(b):
            (a, x), (b, y) = (b, y), (a, x)
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        both = b[at] == a
        joint = x[both] + y[at[both]]
        kth = int(np.partition(joint, -self.k)[-self.k]) if len(joint) >= self.k else 0
        self.pairs[first, second] = max(int(joint.max(initial=0)), self.most[first], self.most[second]), kth

    def search(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that can be among the k best, for terms in a fixed order."""
        pairs = [self.pairs[pair] for pair in zip(terms, terms[1:], strict=False)]
        left = [0] * (len(terms) + 2)  # the most that this term and those behind it can add
        for i in range(len(terms) - 1, -1, -1):
            left[i] = self.most[terms[i]] + left[i + 1]
            if i < len(pairs):
                left[i] = min(left[i], pairs[i][0] + left[i + 2])
        least = max((kth for _, kth in pairs), default=0)
        scores = np.zeros(self.n_docs, np.int64)
        done = 0
        while done < len(terms) and left[done] >= least:
            places, impacts = self.lists[terms[done]]
            scores[places] += impacts
            done += 1
            if len(places) >= self.k:
                reached = scores[places]
                least = max(least, int(np.partition(reached, -self.k)[-self.k]))
        found = np.flatnonzero(scores)
        for i in range(done, len(terms)):
            found = found[scores[found] + left[i] >= least]
            places, impacts = self.lists[terms[i]]
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            held = places[at] == found
            scores[found[held]] += impacts[at[held]]
        if len(found) > self.k:
            found = found[scores[found] >= np.partition(scores[found], -self.k)[-self.k]]
        return found, scores[found]


def search(docs: DataFrame, items: DataFrame, work_dir: str, k: int = TOP, doc_id: str = "doc_id",
           item_id: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item id, rank, doc id, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case. A term
    weighs more the fewer documents hold it; repeats count less and less, and less in documents
    with more terms than usual. Equal scores go to the lesser document id. Every row of ``items``
    is searched by itself and every row of ``docs`` is a document, whatever their ids. Null and
    empty texts have no terms. ``work_dir`` is a new folder that all executors reach.
    """
    spark = docs.sparkSession
    items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"),
                 F.col(text_column).alias("text")).write.parquet(f"{work_dir}/items")
    items = spark.read.parquet(f"{work_dir}/items")
    item_terms(items.select("item", "text")).write.parquet(f"{work_dir}/terms")
    terms = spark.read.parquet(f"{work_dir}/terms")
    postings(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text_column).alias("text")),
             terms).write.parquet(f"{work_dir}/postings")
    lists = spark.read.parquet(f"{work_dir}/postings")
    documents = lists.where("term is null")
    n, length = documents.agg(F.coalesce(F.sum(F.size("docs")), F.lit(0)), F.coalesce(F.sum(
        F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x)), F.lit(0))).first()

    weights = (lists.where("term is not null").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
               .selectExpr("term", f"cast(floor(1000 * ln((2D * {n} + 2) / (2 * df + 1))) as long) as weight"))
    asked = (terms.groupBy(F.shiftright("item", BLOCK_BITS).alias("block"), "term")
             .agg(F.sort_array(F.collect_list("item")).alias("items")).join(weights, "term"))
    asked = F.broadcast(asked) if fits_broadcast(terms) else asked
    work = lists.join(asked, "term").select("shard", "block", "term", "weight", "items", "docs", "counts")
    whole = documents.join(work.select("shard", "block").distinct(), "shard").select(
        "shard", "block", "term", F.lit(None).cast("long"), F.lit(None).cast("array<long>"), "docs", "counts")

    def run(group: pa.Table) -> pa.Table:
        documents = group["term"].to_pylist().index(None)
        ids, sizes = group["docs"][documents].values, group["counts"][documents].values.to_numpy()
        group = group.filter(group["term"].is_valid())
        rows = {t: (w, i, d.values.to_numpy(), c.values.to_numpy()) for t, w, i, d, c in zip(
            group["term"].to_pylist(), group["weight"].to_pylist(), group["items"].to_pylist(),
            group["docs"], group["counts"], strict=True)}
        damping = 8 * (10 + 90 * sizes * n // length)
        shard = ShardLists({t: (d, w * (1_000_000_000 * c // (1000 * c + damping[d])))
                            for t, (w, _, d, c) in rows.items()}, len(sizes), k)
        by_item: dict[int, list[str]] = {}
        for term in sorted(rows, key=lambda t: (-rows[t][0], t)):
            for item in rows[term][1]:
                by_item.setdefault(item, []).append(term)
        for found in by_item.values():
            for pair in zip(found, found[1:], strict=False):
                shard.intersect(*pair)
        best = [(item, *shard.search(found)) for item, found in by_item.items()]
        places = np.concatenate([p for _, p, _ in best])
        return pa.table({"item": np.repeat([i for i, _, _ in best], [len(p) for _, p, _ in best]),
                         "id": ids.take(pa.array(places)), "score": np.concatenate([s for _, _, s in best])})

    found = work.union(whole).groupBy("shard", "block").applyInArrow(run, "item long, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(items.select("item", "item_id"), "item")
            .select(F.col("item_id").alias(item_id), "rank", F.col("id").alias(doc_id), "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                  output_path(spark, "lexical_search", uuid.uuid4().hex))
