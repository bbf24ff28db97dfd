"""Toxicity scores from a weighted lexicon matched after undoing disguised spelling.

Letters of other scripts that look Latin, and digits or signs put for letters, are folded
first. One automaton then finds lexicon terms at the starts of words. The longest entry at
a place counts, so an exception, which is an entry of weight 0, hides the term it begins with.
The weights found are set against the length of the text.

The lexicon and its exceptions are learned from labelled texts: entries are word beginnings
that far more toxic than clean texts hold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.functions.joins import fits_broadcast
from trainyard.sources.tables import read_table

# Cyrillic and Greek letters, each followed by the Latin letter that it looks like.
HOMOGLYPHS = "аa вb еe кk мm нh оo рp сc тt уy хx іi јj ѕs ԁd ɡg αa βb εe ιi κk νv οo ρp τt υu χx"
# Signs written for letters.
SUBSTITUTES = "0o 1i 3e 4a 5s 7t 8b @a $s"
_FOLD = {ord(pair[0]): pair[1] for pair in (HOMOGLYPHS + " " + SUBSTITUTES).split()}
_MARKS = re.compile(r"[\W_]+")

PREFIX_LENGTHS = (4, 5, 6, 8)
# Counts that a task gathers before it hands them on.
HELD_ENTRIES = 100_000
MAX_FITTED_ROWS = 20_000


def fold(text: str) -> str:
    """Lower case with look-alikes undone, a space before each word and at the end."""
    return " " + _MARKS.sub(" ", text.lower().translate(_FOLD)).strip() + " "


def entries(folded: str) -> set[str]:
    """Word beginnings and whole words of a folded text, as the lexicon writes them."""
    words = {w for w in folded.split() if len(w) >= PREFIX_LENGTHS[0]}
    return ({" " + w[:n] for w in words for n in PREFIX_LENGTHS if len(w) >= n}
            | {f" {w} " for w in words})


class Lexicon:
    """Matches weighted entries in texts; entries of weight 0 are exceptions."""

    def __init__(self, weights: dict[str, float]):
        import ahocorasick
        self._terms = ahocorasick.Automaton()
        for term, weight in weights.items():
            self._terms.add_word(term, (len(term), weight))
        if weights:
            self._terms.make_automaton()
        self._empty = not weights

    def features(self, text: str) -> tuple[float, float, float]:
        """Weight found for each word, and in all, both damped, and the damped length."""
        folded = fold(text)
        words = folded.count(" ") - 1
        total, hidden_to = 0.0, 0
        if not self._empty:
            longest = {end + 1 - size: (end, weight)
                       for end, (size, weight) in self._terms.iter(folded)}
            for start in sorted(longest):
                end, weight = longest[start]
                if start >= hidden_to:
                    total += weight
                    hidden_to = end if weight == 0 else hidden_to
        return math.sqrt(total / (words + 10)), math.log1p(total), math.log1p(words)


@dataclass
class ToxicityModel:
    """Lexicon weights and the logistic curve that turns features into a score."""

    weights: dict[str, float]
    curve: np.ndarray

    def scores(self, features: Iterable[tuple[float, float, float]]) -> np.ndarray:
        x = np.array(list(features), float).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(x @ self.curve[:3] + self.curve[3], -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Logistic weights and intercept by Newton's method with a small penalty."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(4)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / max(len(y), 1) + penalty * w
        bend = (x.T * (p * (1 - p))) @ x / max(len(y), 1) + penalty * np.eye(4)
        w -= np.linalg.solve(bend, slope)
    return w


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each entry, toxic and clean; the entry "" counts all texts."""
    counts = (Counter(), Counter())

    def counted() -> pa.RecordBatch:
        terms = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
            ["term", "toxic", "clean"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
            counts[0 if toxic.as_py() else 1].update(entries(fold(text.as_py() or "")) | {""})
            if len(counts[0]) + len(counts[1]) >= HELD_ENTRIES:
                yield counted()
                counts = (Counter(), Counter())
    yield counted()


def learn_lexicon(labelled: DataFrame, exceptions: Iterable[str] = ()) -> dict[str, float]:
    """Weights of the entries that mark toxic texts, from all distinct texts of (text, toxic).

    A text counts once, however many copies it has; it is toxic if half of its labels say so.
    An entry's weight is the log ratio of the shares of toxic and clean texts that hold it; it
    is kept when it stands well clear of chance. A whole word that begins with an entry but is
    at home in clean texts becomes an exception, as do the phrases in ``exceptions``.
    """
    texts = labelled.groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    counts = texts.mapInArrow(_count_entries, "term string, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.where("toxic + clean >= 5").persist()
    try:
        total = counts.where("term = ''").first()
        if total is None:
            return {}
        share = lambda c, n: (F.col(c) + 0.5) / (n + 1.0)
        judged = counts.where("term != ''").select(
            "term", F.log(share("toxic", total["toxic"]) / share("clean", total["clean"])).alias("weight"),
            F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)).alias("error"))
        clear = judged.where("weight >= 1.2 and weight >= 5 * error").collect()
        weights = {r["term"]: r["weight"] for r in clear}
        begins = {t for t in weights if not t.endswith(" ")}
        if begins:
            known = labelled.sparkSession.createDataFrame([(t,) for t in begins], "begin string")
            at_home = judged.where("term like '% ' and weight <= 0").select(
                "term", F.explode(F.array(*[F.substring("term", 1, n + 1) for n in PREFIX_LENGTHS]))
                .alias("begin")).join(F.broadcast(known), "begin").select("term").distinct()
            weights |= {r["term"]: 0.0 for r in at_home.collect()}
    finally:
        counts.unpersist()
    return weights | {fold(phrase): 0.0 for phrase in exceptions}


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic",
                 exceptions: Iterable[str] = ()) -> ToxicityModel:
    """Learn the lexicon from every labelled text, and the curve from at most 20,000 of them.

    Copies of a text teach once.
    Labels that are null, and labels without a text, teach nothing. Without any label, every
    text scores one half at most.
    """
    labels = labels.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("toxic"))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    # Where the labels are few enough to send around, only labelled texts are shuffled.
    taught = F.broadcast(labels) if fits_broadcast(labels) else labels
    weights = learn_lexicon(texts.join(taught, "_id").select("text", "toxic"), exceptions)
    lexicon = labels.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Lexicon(lexicon.value)
        for batch in batches:
            found = np.array([match.features(t.as_py() or "") for t in batch.column(0)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T.copy()), batch.column(1), batch.column(2)],
                                             ["a", "b", "c", "toxic", "hash"])

    sample = F.broadcast(labels.orderBy(F.xxhash64("_id"), "_id").limit(MAX_FITTED_ROWS))
    found = texts.join(sample, "_id").select("text", "toxic", F.xxhash64("text").alias("hash")).mapInArrow(
        run, "a double, b double, c double, toxic int, hash long")
    rows = np.array(found.groupBy("hash", "a", "b", "c").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
                    .orderBy("hash").select("a", "b", "c", "toxic").collect(), float).reshape(-1, 4)
    return ToxicityModel(weights, fit_curve(rows[:, :3], rows[:, 3]))


def score_texts(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                score_column: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score_column`` between 0 and 1; higher is more toxic.

    Null texts count as empty, which are scored too. All rows and columns are kept; a column
    that already has the name of the score is replaced.
    """
    docs = docs.drop(score_column)
    place, shipped = docs.columns.index(text_column), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Lexicon(shipped.value.weights)
        for batch in batches:
            scores = shipped.value.scores(match.features(t.as_py() or "") for t in batch.column(place))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, score_column])

    from pyspark.sql.types import DoubleType, StructType
    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(score_column, DoubleType()))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of rows that never teaches: the id's CRC-32 is divisible by five."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = score_texts(docs, fit_toxicity(docs, labels), score_column="score")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
