"""Phrases whose words occur together far more often than their parts do apart.

The corpus is cut into shards. Each shard keeps a full-text index of its word ids: the words
in front of all suffixes in sorted order, and the same for the text read backwards. Every
phrase is then an interval of both orders, which grows by a word on either side without a
look at the text. Shards list the phrases they hold with their counts, and the sums over all
shards are the counts of the corpus.

A phrase of two words can only be frequent if both words are, and a longer one if all pairs
in it are. What is known to be frequent reaches the shards as a bitmap of fixed size. A bit
may be set by chance, which costs a few rows more and changes no result.
"""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainyard.llm.words import (
    BREAK, TEXT_END, byte_table, checksum_bitmap, cut_words, in_bitmap, word_checksums)
from trainyard.session import output_path
from trainyard.sources.tables import read_table

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
# A longer phrase hides those inside it when it has this share of their occurrences.
HIDING_PERCENT = 80
SHARD_WORDS = 600_000
# Occurrences that are looked at together, to bound the memory of a task.
_STEP = 1 << 18
_ROWS = 500

_TABLE = byte_table(spaces=b" \t", breaks=b".,;:!?\n\x0b\x0c\r")
# What the checksums of a language, a word and the next one are multiplied with.
_FACTORS = (1, 31, 1009)


class ShardIndex:
    """Intervals of the phrases in a text of word ids, where 0 ends a phrase.

    ``before`` holds the ids in front of the sorted suffixes, and ``after`` those behind the
    sorted reversed prefixes. Both are sorted by one word less than the longest phrase has, as
    the last word to join a phrase only needs to be counted.
    """

    def __init__(self, ids: np.ndarray):
        self.before, self.after = _preceding(ids), _preceding(ids[::-1])
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(ids))])
        self._steps = [_places(self.before), _places(self.after)]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All phrases of one word: (n, 1) ids, and where their two intervals start and how long they are."""
        ids = np.flatnonzero(np.diff(self.starts)[1:]) + 1
        return ids[:, None], np.stack([self.starts[ids]] * 2), np.diff(self.starts)[ids]

    def extend(self, phrases: np.ndarray, starts: np.ndarray, counts: np.ndarray,
               right: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every phrase with every word that stands next to it, on its right or left side."""
        part = np.cumsum(counts) // _STEP
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(counts)]
        grown = [self._extend(phrases[a:b], starts[:, a:b], counts[a:b], right)
                 for a, b in zip(cuts, cuts[1:], strict=False)]
        return tuple(np.concatenate(column, axis=-1 if column[0].ndim == 2 and i else 0)
                     for i, column in enumerate(zip(*grown, strict=True)))

    def _extend(self, phrases: np.ndarray, starts: np.ndarray, counts: np.ndarray,
                right: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        column, side = (self.after, 1) if right else (self.before, 0)
        owner = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = starts[side][owner] + offset
        word = column[at]
        # Places of equal words behind one phrase follow each other, so sorting them groups the words.
        order = np.argsort(owner * np.int64(len(column)) + self._steps[side][at])
        owner, word, at = owner[order], word[order], self._steps[side][at][order]
        first = np.ones(len(owner), bool)
        first[1:] = (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])
        first = np.flatnonzero(first)
        sizes = np.diff(np.append(first, len(owner)))
        # In the other order, the interval is cut into pieces by the new word.
        begins = np.cumsum(counts) - counts
        grown = np.empty((2, len(first)), np.int64)
        grown[side] = at[first]
        grown[1 - side] = starts[1 - side][owner[first]] + first - begins[owner[first]]
        kept = word[first] > 0
        old, new = phrases[owner[first]], word[first][:, None]
        both = np.hstack([old, new] if right else [new, old])
        return both[kept], grown[:, kept], sizes[kept]


def _preceding(ids: np.ndarray, depth: int = LONGEST - 1) -> np.ndarray:
    """The id in front of each suffix, the suffixes sorted by their first ``depth`` ids."""
    columns = [np.roll(ids, -i).astype(np.int64) for i in range(depth)]
    bits = 63 // depth
    if ids.max(initial=0) >> bits:
        return np.roll(ids, 1)[np.lexsort(columns[::-1])]
    key = np.zeros(len(ids), np.int64)
    for column in columns:
        key = (key << bits) | column
    return np.roll(ids, 1)[np.argsort(key)]


def _places(column: np.ndarray) -> np.ndarray:
    """Where the suffix that begins with each id of the column stands in the sorted order."""
    places = np.empty(len(column), np.int64)
    at = np.arange(len(column))
    places[np.argsort(column * np.int64(len(column)) + at)] = at
    return places


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, vocabulary and word ids of some texts at a time.

    Id 0 stands between pieces; words begin at id 2.
    """
    vocabularies: dict[str, defaultdict] = {}
    texts: dict[str, list[np.ndarray]] = defaultdict(list)
    held = 0

    def built() -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        for lang in list(texts):
            yield lang, list(vocabularies.pop(lang)), np.concatenate(texts.pop(lang))

    for batch in batches:
        order = pc.sort_indices(batch.column(0))
        first = 0
        for run in batch.column(0).take(order).value_counts().to_pylist():
            lang, last = run["values"], first + run["counts"]
            # Some rows at a time, so that the batch is never copied whole.
            parts = (cut_words(batch.column(1).take(order[a:min(a + _ROWS, last)]), _TABLE)
                     for a in range(first, last, _ROWS))
            first = last
            for _, _, words in chain.from_iterable(parts):
                if lang not in vocabularies:
                    vocabularies[lang] = defaultdict(None, {BREAK: 0, TEXT_END: 0})
                    vocabularies[lang].default_factory = vocabularies[lang].__len__
                texts[lang].append(np.fromiter(map(vocabularies[lang].__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= SHARD_WORDS:
                    yield from built()
                    held = 0
    yield from built()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, ids in _shards(batches):
        counts = np.bincount(ids, minlength=len(words))[2:]
        if len(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts)), pa.array(words[2:]).cast(pa.string()), pa.array(counts)],
                ["lang", "phrase", "count"])


def _bitmap(frequent: DataFrame) -> bytes:
    """A bitmap of the (lang, phrase) in ``frequent``, phrases having one or two words."""
    second = F.when(F.col("phrase").contains(" "), F.substring_index("phrase", " ", -1)).otherwise("")
    parts = (F.col("lang"), F.substring_index("phrase", " ", 1), second)
    sums = [F.crc32(part.cast("binary")) * factor for part, factor in zip(parts, _FACTORS, strict=True)]
    return checksum_bitmap(frequent.select(sums[0] + sums[1] + sums[2]))


def _is_frequent(bitmap: bytes, lang: str, first: np.ndarray, second: np.ndarray | int = 0) -> np.ndarray:
    """Whether words or pairs are in the bitmap, given the checksums of their words."""
    return in_bitmap(bitmap, zlib.crc32(lang.encode()) * _FACTORS[0] + first * _FACTORS[1] + second * _FACTORS[2])


def _listed(docs: DataFrame, frequent: DataFrame, enumerate_phrases: Callable) -> DataFrame:
    """Sums over all shards of what ``enumerate_phrases(index, lang, checksums)`` lists.

    The indexes hold the words in ``frequent`` only; other words end a phrase.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(_bitmap(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, ids in _shards(batches):
            sums = word_checksums(words)
            kept = _is_frequent(shipped.value, lang, sums)
            kept[:2] = False
            ids = np.where(kept, np.cumsum(kept), 0).astype(np.int32)[ids]
            ids = ids[(ids > 0) | (np.roll(ids, 1) > 0)]  # one 0 between pieces is enough
            index = ShardIndex(np.append(ids, np.int32(0)))
            words = pa.array(words[2:]).cast(pa.string()).filter(pa.array(kept[2:]))
            for phrases, counts in enumerate_phrases(index, lang, np.append(0, sums[kept])):
                for a in range(0, len(counts), _STEP):
                    parts = [words.take(pa.array(ids - 1)) for ids in phrases[a:a + _STEP].T]
                    joined = pc.binary_join_element_wise(*parts, " ")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(joined)), joined, pa.array(counts[a:a + _STEP])],
                        ["lang", "phrase", "count"])

    return (docs.mapInArrow(run, "lang string, phrase string, count long")
            .groupBy("lang", "phrase").agg(F.sum("count").alias("count")))


def frequent_phrases(docs: DataFrame, work_dir: str, min_count: int = MIN_COUNT, lang_column: str = "lang",
                     text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words with at least ``min_count`` occurrences, and the words of each language.

    The first table has ``lang``, ``phrase`` (words joined by spaces), ``size`` and ``count``; the
    second ``lang`` and ``n``, all word occurrences. A null language counts as ``und``; null and
    empty texts hold no words. ``work_dir`` is a new folder that all executors reach.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(text_column).isNotNull()).select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    (docs.mapInArrow(_count_words, "lang string, phrase string, count long")
     .groupBy("lang", "phrase").agg(F.sum("count").alias("count")).write.parquet(f"{work_dir}/words"))
    words = spark.read.parquet(f"{work_dir}/words")
    enough = F.col("count") >= min_count

    def pairs(index: ShardIndex, lang: str, sums: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        phrases, _, counts = index.extend(*index.words(), right=True)
        yield phrases, counts

    _listed(docs, words.where(enough), pairs).where(enough).write.parquet(f"{work_dir}/pairs")
    found = spark.read.parquet(f"{work_dir}/pairs")
    shipped = spark.sparkContext.broadcast(_bitmap(found))

    def longer(index: ShardIndex, lang: str, sums: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held = index.extend(*index.words(), right=True)
        for size in range(2, LONGEST + 1):
            # The pair at the end that has just grown must be frequent; the others are already.
            right = size % 2 == 0
            pair = held[0][:, -2:] if right else held[0][:, :2]
            kept = _is_frequent(shipped.value, lang, sums[pair[:, 0]], sums[pair[:, 1]])
            held = held[0][kept], held[1][:, kept], held[2][kept]
            if size > 2:
                yield held[0], held[2]
            if size < LONGEST:
                held = index.extend(*held, right=not right)

    _listed(docs, words.where(enough), longer).where(enough).write.parquet(f"{work_dir}/longer")
    phrases = words.where(enough).union(found).union(spark.read.parquet(f"{work_dir}/longer"))
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1
    return (phrases.select("lang", "phrase", size.alias("size"), "count"),
            words.groupBy("lang").agg(F.sum("count").alias("n")))


def collocations(docs: DataFrame, work_dir: str, top: int = TOP, min_count: int = MIN_COUNT,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of each language, best first.

    A phrase cut in two scores ``2,000,000 a / (l + r)``, rounded down: ``a`` counts the phrase,
    ``l`` and ``r`` its parts. Its worst cut counts, the first of equal ones. A phrase goes if a
    longer one that holds it has at least 80% of its occurrences. Ties go to the more frequent
    phrase, then to the lesser one by its bytes. See ``frequent_phrases`` for odd input.
    """
    phrases, totals = frequent_phrases(docs, work_dir, min_count, lang_column, text_column)
    longer = phrases.where("size > 2")
    # The longest phrases that hold a phrase are no more frequent than those one word longer than it.
    inside = longer.select("lang", "count", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
        .alias("phrase")).groupBy("lang", "phrase").agg(F.max("count").alias("outer"))
    kept = (phrases.where("size > 1").join(inside, ["lang", "phrase"], "left")
            .where(f"outer is null or 100 * outer < {HIDING_PERCENT} * count")
            .select("lang", "phrase", "size", F.col("count").alias("a")))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    part = lambda side, count: phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(count))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("2000000 * cast(a as decimal(30, 0)) div (l + r)"))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (worst.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of all documents."""
    return collocations(read_table(spark, tables_dir, "documents"),
                        output_path(spark, "phrases", uuid.uuid4().hex))
