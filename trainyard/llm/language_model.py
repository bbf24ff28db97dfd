"""Log probabilities of texts under a word-pair model with Katz backoff, trained on part of them.

A word after another is as likely as their pair's count in the training texts says, less a
Good-Turing discount for rare pairs. What the discounts free goes to the words never seen
there, in proportion to how likely they are anywhere; each context's backoff weight makes its
probabilities add up to exactly one. Counts of single words are discounted alike, and what that
frees is the probability of an unknown word.

Texts are cut into chunks of about two million words. A chunk asks for the counts of its distinct
words, then of its distinct pairs, and sends along how often its own training texts hold them.
Questions are dealt by hash to buckets, each of which holds one part of the count tables, sums
up what all chunks sent and answers them. A very common word or pair takes up one entry for each
chunk, and pairs of very common first words are dealt to many buckets. Words are told apart by
64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trainyard.llm.words import TEXT_END, byte_table, cut_words
from trainyard.session import output_path
from trainyard.sources.tables import read_table

CHUNK_WORDS = 2_000_000
BUCKET_ENTRIES = 1_000_000
# Counts up to this one are discounted.
RARE = 5
# Pairs are dealt by both words once the first one is this common.
COMMON = 1 << 20

# Bits of a hash that tell apart the words that follow one word.
_SHORT = (1 << 48) - 1
_TABLE = byte_table(spaces=b" \t\n\x0b\x0c\r")


def discounts(counts_of_counts: list[float]) -> np.ndarray:
    """Share of each count 0 to ``RARE`` that is kept, from how many items have counts 1, 2, ….

    Where the Good-Turing estimate is undefined or outside (0, 1), as in small samples, half an
    occurrence is taken off.
    """
    n = np.array([0.0, *counts_of_counts])
    r = np.arange(1, RARE + 1)
    with np.errstate(all="ignore"):
        last = (RARE + 1) * n[RARE + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - last) / (1 - last)
    return np.concatenate([[0.0], np.where((kept > 0) & (kept < 1), kept, 1 - 0.5 / r)])


def _discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return np.where(counts > RARE, counts, kept[np.minimum(counts, RARE)] * counts)


class WordModel:
    """Probabilities of single words by their training counts."""

    def __init__(self, tokens: int, distinct: int, counts_of_counts: list[int]):
        self.tokens, self.distinct = tokens, distinct
        self.kept = discounts(counts_of_counts)
        rare = np.arange(1, RARE + 1) * np.array(counts_of_counts[:RARE])
        freed = float((rare * (1 - self.kept[1:])).sum())
        self.mass = tokens if freed else tokens + 1
        self.unknown = (self.mass - tokens + freed) / self.mass

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, self.kept) / self.mass, self.unknown)


def _owners(tokens: np.ndarray) -> np.ndarray:
    """Place of the text that each token belongs to."""
    ends = tokens == 0
    return np.cumsum(ends) - ends


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, their first bytes together, then their second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).data, 1)


def _opened(column: pa.ChunkedArray | pa.Array, kind: str = "int64") -> list[np.ndarray]:
    """The arrays of a column of packed ones."""
    size = np.dtype(kind).itemsize
    planes = (np.frombuffer(zstandard.decompress(value), np.uint8).reshape(size, -1) for value in column.to_pylist())
    return [np.ascontiguousarray(p.T).reshape(-1).view(kind) for p in planes]


def _once(values: np.ndarray) -> np.ndarray:
    """Zero in place of each value that repeats the one before it."""
    return np.where(np.append(True, values[1:] != values[:-1]), values, 0)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Undo ``_once``."""
    return values[np.maximum.accumulate(np.where(values != 0, np.arange(len(values)), 0))]


def cut_chunks(docs: DataFrame) -> DataFrame:
    """Word ids of some texts of (id, text, trains) at a time.

    ``words`` has the hash of each id, and ``times`` its count in training texts. Id 0 ends
    each text, and is also the context of each first word.
    """
    id_type = docs.schema["id"].dataType
    schema = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(to_arrow_type(id_type))), ("trains", pa.list_(pa.bool_())),
                        ("n_words", pa.int64()), ("n_tokens", pa.int64()), ("words", pa.binary()), ("times", pa.binary()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 40
        ids: defaultdict = defaultdict(None, {TEXT_END: 0})
        ids.default_factory = ids.__len__
        parts: list[np.ndarray] = []
        rows: list[pa.RecordBatch] = []

        def built() -> pa.RecordBatch:
            table, tokens = pa.Table.from_batches(rows), np.concatenate(parts)
            trains = table["trains"].to_numpy()
            words = np.fromiter(map(xxhash.xxh64_intdigest, ids), np.uint64, len(ids)).view(np.int64)
            times = np.bincount(tokens, trains[_owners(tokens)], len(ids)).astype(np.int64)
            return pa.RecordBatch.from_pylist([{
                "chunk": chunk, "ids": table["id"].to_pylist(), "trains": trains.tolist(),
                "n_words": len(words), "n_tokens": len(tokens), "words": _packed(words), "times": _packed(times), "tokens": _packed(tokens)}], schema)

        for batch in batches:
            for first, last, words in cut_words(batch.column("text"), _TABLE):
                parts.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
                rows.append(batch.slice(first, last - first).select(["id", "trains"]))
                if sum(map(len, parts)) >= CHUNK_WORDS:
                    yield built()
                    chunk += sum(r.num_rows for r in rows)
                    ids.clear()
                    ids[TEXT_END] = 0
                    parts, rows = [], []
        if rows:
            yield built()

    return docs.mapInArrow(run, f"chunk long, ids array<{id_type.simpleString()}>, trains array<boolean>, "
                                "n_words long, n_tokens long, words binary, times binary, tokens binary")


def _dealt(chunk: int, bucket: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each bucket, with its part of the columns in their order."""
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    return pa.table({"bucket": names.astype(np.int64), "chunk": np.full(len(names), chunk), **{
        name: pa.array([_packed(_once(part) if name == "first" else part)
                        for part in np.split(values[order], starts[1:])], pa.binary())
        for name, values in columns.items()}})


def _collected(answers: pa.Table, level: int, bucket: np.ndarray, column: str = "counts") -> np.ndarray:
    """Answers of all buckets, in the order in which the chunk has what it asked for."""
    rows = answers.filter(pc.equal(answers["level"], level)).sort_by("bucket")
    values = np.concatenate(_opened(rows[column], "bool" if column == "whole" else "int64"))
    found = np.empty_like(values)
    found[np.argsort(bucket, kind="stable")] = values
    return found


def _answers(level: int, group: pa.Table, asked: list[np.ndarray], summary: list, **columns: np.ndarray) -> pa.Table:
    """A row for each row of ``group`` with its part of the columns, and one with the summary alone."""
    ends = np.cumsum([len(a) for a in asked])[:-1]
    return pa.table({
        "level": np.full(len(group) + 1, level, np.int32),
        "bucket": pa.array([*group["bucket"].to_pylist(), None], pa.int64()),
        "chunk": pa.array([*group["chunk"].to_pylist(), None], pa.int64()),
        **{name: pa.array([*map(_packed, np.split(values, ends)), None], pa.binary()) for name, values in columns.items()},
        "summary": pa.ListArray.from_arrays(pa.array([0] * (len(group) + 1) + [len(summary)], pa.int32()), summary)})


def _word_buckets(words: np.ndarray, buckets: int) -> np.ndarray:
    return words.view(np.uint64) % np.uint64(buckets)


def _pairs(tokens: np.ndarray, words: np.ndarray, counts: np.ndarray,
           buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs as ids of both words, which of them ends at each token, and their buckets."""
    before = np.concatenate([[0], tokens[:-1]])
    pairs, at = np.unique(before * np.int64(len(words)) + tokens, return_inverse=True)
    first, second = np.divmod(pairs, len(words))
    spread = np.where(counts[first] >= COMMON, words[second], 0)
    return first, second, at, _word_buckets(words[first] ^ spread, buckets)


def _count_words(group: pa.Table) -> pa.Table:
    """Answer the chunks that ask for words.

    The summary has all occurrences, the number of words, and how many have each rare count.
    """
    asked = _opened(group["words"])
    _, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(at, np.concatenate(_opened(group["times"]))).astype(np.int64)
    summary = [counts.sum(), (counts > 0).sum(), *((counts == r).sum() for r in range(1, RARE + 2))]
    return _answers(1, group, asked, pa.array(summary, pa.int64()), counts=counts[at])


_CONTEXT = ["word", "seen", "often", *(f"n{r}" for r in range(1, RARE + 2))]


def _pair_counter(model: WordModel):
    """Answers for pairs: counts, and whether the first word has no rare pair.

    The summary lists the first words with what their pairs add up to: the
    probability of the second words by themselves, counts beyond the rare ones, and how many
    pairs have each rare count.
    """
    def run(group: pa.Table) -> pa.Table:
        asked = _opened(group["first"])
        first, second, times, alone = map(np.concatenate, (
            [_repeated(part) for part in asked], *(_opened(group[c]) for c in ("second", "times", "alone"))))
        order = np.lexsort((second, first))
        ordered = first[order], second[order]
        new = np.ones(len(order), bool)
        new[1:] = (ordered[0][1:] != ordered[0][:-1]) | (ordered[1][1:] != ordered[1][:-1])
        starts = np.flatnonzero(new)
        counts = np.add.reduceat(times[order], starts)
        words, begins, sizes = np.unique(ordered[0][starts], return_index=True, return_counts=True)
        added = [np.add.reduceat(values, begins) for values in (
            np.where(counts > 0, model.probability(alone[order][starts]), 0), np.where(counts > RARE, counts, 0),
            *((counts == r).astype(np.int64) for r in range(1, RARE + 2)))]
        whole = sum(added[2:2 + RARE]) == 0
        answers = np.empty(len(order), np.int64), np.empty(len(order), bool)
        pair = np.cumsum(new) - 1
        answers[0][order], answers[1][order] = counts[pair], np.repeat(whole, sizes)[pair]

        seen = added[1] + sum(added[2:]) > 0
        contexts = pa.StructArray.from_arrays([pa.array(c[seen]) for c in (words, *added)], _CONTEXT)
        return _answers(2, group, asked, contexts, counts=answers[0], whole=answers[1])
    return run


def score_texts(docs: DataFrame, trains: Column, work_dir: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The log10 probability of each text of ``docs``, learned from rows where ``trains`` holds.

    Words are runs of anything but white space, A-Z in lower case; the end of a text counts as
    one more. Returns one row for each row of ``docs``: the id, ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (by counts of single words, one
    added to each) and ``score``. Null texts are empty, and a null ``trains`` is false. The tables
    of counts and backoff weights stay in ``work_dir``, a new folder that all executors reach.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    chunks = stored(cut_chunks(docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.coalesce(trains, F.lit(False)).alias("trains"))), "chunks")
    entries = chunks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    word_buckets, pair_buckets = ((n or 0) // BUCKET_ENTRIES + 1 for n in entries)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, times = (_opened(batch.column(c).slice(row, 1))[0] for c in ("words", "times"))
                yield from _dealt(batch.column("chunk")[row].as_py(), _word_buckets(words, word_buckets),
                                  words=words, times=times).to_batches()

    words = stored(chunks.select("chunk", "words", "times").mapInArrow(
        ask_words, "bucket long, chunk long, words binary, times binary").groupBy("bucket").applyInArrow(
        _count_words, "level int, bucket long, chunk long, counts binary, summary array<long>"), "words")
    totals = words.where("chunk is null").agg(*(F.sum(F.col("summary")[i]) for i in range(RARE + 3))).first()
    model = WordModel(totals[0] or 0, totals[1] or 0, [n or 0 for n in totals[2:]])

    def opened(chunk: pa.Table, answers: pa.Table) -> tuple[np.ndarray, ...]:
        tokens, words = _opened(chunk["tokens"], "int32")[0], _opened(chunk["words"])[0]
        trains = chunk["trains"][0].values.to_numpy(zero_copy_only=False)
        counts = _collected(answers, 1, _word_buckets(words, word_buckets))
        return tokens, words, trains, counts, *_pairs(tokens, words, counts, pair_buckets)

    def ask_pairs(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, words, trains, counts, first, second, at, bucket = opened(chunk, answers)
        times = np.bincount(at, trains[_owners(tokens)], len(first)).astype(np.int64)
        return _dealt(chunk["chunk"][0].as_py(), bucket, first=words[first], second=words[second] & _SHORT,
                      times=times, alone=counts[second])

    answered = words.where("chunk is not null").drop("summary")
    texts = chunks.drop("times")
    pairs = stored(texts.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(
        ask_pairs, "bucket long, chunk long, first binary, second binary, times binary, alone binary").groupBy("bucket").applyInArrow(
        _pair_counter(model), "level int, bucket long, chunk long, counts binary, whole binary, "
        f"summary array<struct<word: long, seen: double, {', '.join(f'{c}: long' for c in _CONTEXT[2:])}>>"), "pairs")

    contexts = pairs.where("chunk is null").selectExpr("inline(summary)")
    rare = contexts.agg(*(F.sum(c) for c in _CONTEXT[3:])).first()
    kept = discounts([n or 0 for n in rare])
    summed = contexts.groupBy("word").agg(*(F.sum(c).alias(c) for c in _CONTEXT[1:]))
    left = sum((F.col(f"n{r}") * float(r * kept[r]) for r in range(1, RARE + 1)), F.col("often"))
    count = sum((F.col(f"n{r}") * r for r in range(1, RARE + 1)), F.col("often"))
    is_whole = sum((F.col(f"n{r}") for r in range(1, RARE + 1)), F.lit(0)) == 0
    mass = count + F.when(is_whole | (count >= COMMON), 1).otherwise(0)
    backoff = stored(summed.select("word", F.log10((1 - left / mass) / (1 - F.col("seen"))).alias("backoff")), "backoff")

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, words, _, alone, first, second, at, bucket = opened(chunk, answers)
        counts = _collected(answers, 2, bucket)
        context = alone[first]
        mass = context + (_collected(answers, 2, bucket, "whole") | (context >= COMMON))
        log = np.log10(np.where(counts > 0, _discounted(counts, kept) / np.maximum(mass, 1),
                                model.probability(alone[second])))
        owner = _owners(tokens)
        rows = len(chunk["ids"][0].values)
        total = lambda values: np.bincount(owner, values, rows)
        base = np.log10((alone + 1) / (model.tokens + model.distinct + 1))
        backs_off = np.flatnonzero(((counts == 0) & (context > 0))[at])
        missing = words[first[at[backs_off]]]
        return pa.table({
            "row": chunk["chunk"][0].as_py() + np.arange(rows), "id": chunk["ids"][0].values,
            "n_tokens": np.bincount(owner, minlength=rows), "n_known": total(alone[tokens] > 0).astype(np.int64),
            "base_score": total(base[tokens]), "score": total(log[at]),
            "missing": pa.ListArray.from_arrays(np.searchsorted(owner[backs_off], np.arange(rows + 1)).astype(np.int32), missing)})

    both = answered.withColumn("whole", F.lit(None).cast("binary")).union(
        pairs.where("chunk is not null").drop("summary"))
    scored = stored(texts.groupBy("chunk").cogroup(both.groupBy("chunk")).applyInArrow(
        score, f"row long, id {id_type}, n_tokens long, n_known long, base_score double, score double, "
               "missing array<long>"), "scored")
    weights = (scored.select("row", F.explode("missing").alias("word")).groupBy("row", "word").agg(
        F.count("*").alias("times")).join(backoff, "word").groupBy("row").agg(
        F.sum(F.col("times") * F.col("backoff")).alias("weight")))
    return scored.join(weights, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from those whose id has a CRC-32 that leaves no 2 when divided by 7."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out,
                         output_path(spark, "language_model", uuid.uuid4().hex))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
