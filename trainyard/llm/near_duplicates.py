"""Near-duplicate documents: a MinHash LSH forest finds groups, exact Jaccard settles them.

Each text gets one signature per tree. Texts meet at a node of a tree, that is, where their
signatures begin with the same values. Prefixes start at full depth and are shortened until
two texts at the threshold meet in some tree with the target probability. Texts that meet,
directly or through others, form a group; within groups, the similarity of every pair of texts
is computed exactly from their shingles, in blocks of bounded size that return counts and
classes, never pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.session import output_path
from trainyard.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
TREES = 16
FULL_DEPTH = 10
RECALL = 0.99
# Texts compared with each other in one piece of work.
BLOCK_TEXTS = 512

_IS_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
# The same for whole texts: a letter or digit of ASCII, or any other character.
_HAS_WORD = r"[0-9A-Za-z]|[^\x00-\x7F]"
_CHUNK = 1 << 15
TEXT_BYTES = 1 << 20


def matching_depth(similarity: float = SIMILARITY, trees: int = TREES, depth: int = FULL_DEPTH,
                   recall: float = RECALL) -> int:
    """Shorten the matched prefix until texts at ``similarity`` meet often enough."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of the texts, and each text's first place among them.

    Words are runs of letters and digits in lower case. A text of fewer words than a shingle
    has one shingle of all its words; one without words has none.
    """
    texts = texts.cast(pa.large_string())
    # Some texts at a time, as the steps need many times the memory of their text.
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // TEXT_BYTES
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(texts)]])
    hashes, bounds = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        found, ends = _shingle_hashes(texts.slice(a, b - a), words)
        hashes.append(found)
        bounds.append(ends[1:] + (bounds[-1][-1] if len(bounds[-1]) else 0))
    return np.concatenate(hashes), np.concatenate(bounds)


def _shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    texts = pa.concat_arrays([pc.utf8_lower(pc.fill_null(texts, ""))])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = ends[:-1][ends[:-1] < len(data)]
    begins[firsts] = inside[firsts]  # a text's first word does not continue the last one's
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, ends))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))\
        if starts[0] == 0 else np.concatenate([np.zeros(starts[0], np.int64), np.arange(
            starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))])
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    value = np.where(inside, data.astype(np.uint64) + np.uint64(1), np.uint64(0)) * powers[place]
    word = _mixed(np.add.reduceat(value, starts))

    shingles = np.maximum(counts - words + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    word_start = np.concatenate([[0], np.cumsum(counts)])[:-1]
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - word_start, shingles)
    last = np.repeat(word_start + counts, shingles)
    total = np.zeros(len(at), np.uint64)
    for i in range(words):
        there = at + i
        part = word[np.minimum(there, len(word) - 1)] * np.uint64(2 * i + 1)
        total = _mixed(total + np.where(there < last, part, np.uint64(i)))
    return total, bounds


def forest_keys(hashes: np.ndarray, bounds: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """For each text and tree, one number that stands for the first ``depth`` MinHash values."""
    multipliers = np.random.default_rng(5).integers(1, 1 << 62, (trees, depth), np.uint64) * np.uint64(2) + np.uint64(1)
    texts = len(bounds) - 1
    keys = np.zeros((texts, trees), np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    first = 0
    while first < len(filled):  # a few texts at a time stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(bounds[filled + 1], bounds[filled[first]] + _CHUNK, "right")))
        rows = filled[first:last]
        part = hashes[bounds[rows[0]]:bounds[rows[-1] + 1]]
        starts = bounds[rows] - bounds[rows[0]]
        for tree in range(trees):
            key = np.zeros(len(rows), np.uint64)
            for m in multipliers[tree]:
                key = _mixed(key + (np.minimum.reduceat(part * m, starts) >> np.uint64(16)))
            keys[rows, tree] = key
        first = last
    return keys


def connected_classes(edges: DataFrame, work_dir: str) -> DataFrame:
    """Columns ``id`` and ``root``, the least id that each id of the edges (a, b) connects to.

    Alternates two steps that hang every node under the least neighbour it knows, first for
    greater neighbours, then for lesser ones, until nothing moves. Each round's edges are
    written to ``work_dir``, so a lost executor costs one round.
    """
    spark = edges.sparkSession
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    done, turn = None, 0
    while True:
        path = f"{work_dir}/{turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == done:
            return (edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
                    .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()))
        done, turn = state, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).distinct())


def _compare(texts: pa.Array, left: np.ndarray, right: np.ndarray, weights: np.ndarray,
             similarity: float, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Weighted links of each text to the other side, and the least place in its class here."""
    hashes, bounds = shingle_hashes(texts, words)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])  # each shingle once a text
    hashes, owner = hashes[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts))
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, int)
    holders = np.diff(np.append(starts, len(hashes)))
    column = np.repeat(np.cumsum(holders > 1) - 1, holders)
    shared = np.repeat(holders > 1, holders)  # shingles of one text alone add to no pair
    owner, column = owner[shared], column[shared]
    common = np.zeros((len(left), len(right)), np.float32)
    row = np.full(len(texts), -1)
    row[left] = np.arange(len(left))
    col = np.full(len(texts), -1)
    col[right] = np.arange(len(right))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        held = np.zeros((len(texts), 4096), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held[left] @ held[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    linked = (common >= similarity * union - 1e-6 * union) & (union > 0)
    same = left[:, None] == right[None, :]
    linked &= ~same
    links = np.zeros(len(texts), np.int64)
    links[left] += linked @ weights[right]
    if left is not right:
        links[right] += linked.T @ weights[left]
    near_left, near_right = np.nonzero(linked)
    a, b = left[near_left], right[near_right]
    root = np.arange(len(texts))
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return links, root
        root = low


def link_near_duplicates(docs: DataFrame, work_dir: str, id_column: str = "doc_id",
                         text_column: str = "text", similarity: float = SIMILARITY,
                         words: int = WORDS, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """Per distinct id: id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other ids whose word shingles have a Jaccard similarity of at least
    ``similarity``, exact copies included; ``class_id`` is the least id that links lead to. Texts
    without words (null ones too) are alone. Rows with a null id take no part and are left out.
    Rows that repeat an id count once, with the least of their texts. ``work_dir`` is a new
    folder that all executors reach.
    """
    spark, depth = docs.sparkSession, matching_depth(similarity, trees, FULL_DEPTH, recall)
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"),
                                                            F.col(text_column).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = shingle_hashes(batch.column(1), words)
            keys = forest_keys(hashes, bounds, trees, depth).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(np.where(np.diff(bounds) > 0, trees, 0))])
            kept = keys[np.diff(bounds) > 0].ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(kept))],
                ["id", "digest", "keys"])

    # Texts without words are told apart by their marks alone, whatever white space they have.
    whole = F.coalesce("text", F.lit(""))
    marks = F.when(whole.rlike(_HAS_WORD), whole).otherwise(F.regexp_replace(whole, r"\s+", ""))
    (texts.withColumn("digest", F.sha2(marks, 256))
     .mapInArrow(sign, f"id {id_type}, digest string, keys array<long>").write.parquet(f"{work_dir}/signed"))
    signed = spark.read.parquet(f"{work_dir}/signed")
    copies = (signed.where(F.size("keys") > 0).groupBy("id").agg(F.min("digest").alias("digest"))
              .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")))

    # One text of each set of copies; at every node it meets the node's least id.
    nodes = (signed.join(copies.select("digest", F.col("first").alias("id")), ["digest", "id"])
             .select("id", F.posexplode("keys").alias("tree", "key")))
    shared = (nodes.groupBy("tree", "key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
              .where("least != most").drop("most"))
    meets = nodes.join(shared, ["tree", "key"]).select(F.col("id").alias("a"), F.col("least").alias("b"))
    groups = connected_classes(meets, f"{work_dir}/groups")

    # Large groups are cut into blocks; each pair of blocks is one piece of work.
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    members = (groups.join(sizes, "root").join(copies.withColumnRenamed("first", "id"), "id")
               .select("id", "root", "digest", "copies", block.alias("block"),
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    pieces = members.select("id", "digest", "root", "copies", "block",
                            F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    work = (texts.join(pieces, "id").where(F.sha2("text", 256) == F.col("digest"))
            .select("root", "one", "two", "block", "id", "copies", "text")
            .repartition("root", "one", "two").sortWithinPartitions("root", "one", "two", "id"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            piece = piece.combine_chunks()
            block, one, two = (piece.column(c).to_numpy() for c in ("block", "one", "two"))
            left = np.flatnonzero(block == one[0])
            right = left if one[0] == two[0] else np.flatnonzero(block == two[0])
            links, root = _compare(piece.column("text").combine_chunks(), left, right,
                                   piece.column("copies").to_numpy(), similarity, words)
            ids = piece.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(root)), pa.array(links)],
                                             ["id", "root", "links"])

    (work.mapInArrow(settle, f"id {id_type}, root {id_type}, links long")
     .write.parquet(f"{work_dir}/settled"))
    settled = spark.read.parquet(f"{work_dir}/settled")
    classes = connected_classes(settled.select(F.col("id").alias("a"), F.col("root").alias("b")),
                                f"{work_dir}/classes")
    linked = settled.groupBy("id").agg(F.sum("links").alias("links"))
    firsts = (copies.join(linked.withColumnRenamed("id", "first"), "first", "left")
              .join(classes.withColumnRenamed("id", "first"), "first", "left")
              .select("digest", F.coalesce("root", "first").alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    ids = signed.groupBy("id").agg(F.min(F.when(F.size("keys") > 0, F.col("digest"))).alias("digest"))
    return ids.join(firsts, "digest", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that follow each other with equal (root, one, two), as one table each."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True))
        begin = 0
        for row in range(len(keys) + 1):
            if row < len(keys) and keys[row] == last:
                continue
            if row > begin:
                held.append(batch.slice(begin, row - begin))
            if row < len(keys):
                if held:
                    yield pa.Table.from_batches(held)
                held, last, begin = [], keys[row], row
    if held:
        yield pa.Table.from_batches(held)


def drop_near_duplicates(docs: DataFrame, work_dir: str, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one document, the one of least id, left of each near-duplicate class.

    Of texts without words, one is left for each run of marks; empty, blank and null texts
    count as one. Rows with a null id stay. Other rules are those of ``link_near_duplicates``.
    """
    classes = link_near_duplicates(docs, work_dir, id_column, text_column)
    extra = classes.where(F.col(id_column) != F.col("class_id")).select(id_column)
    signed = docs.sparkSession.read.parquet(f"{work_dir}/signed")
    wordless = (signed.groupBy("id").agg(F.max(F.size("keys")).alias("keys"), F.min("digest").alias("digest"))
                .where("keys = 0"))
    firsts = wordless.groupBy("digest").agg(F.min("id").alias("id"))
    copies = wordless.join(firsts, "id", "left_anti").select(F.col("id").alias(id_column))
    return docs.join(extra.union(copies), id_column, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents"),
                                output_path(spark, "near_duplicates", uuid.uuid4().hex))
