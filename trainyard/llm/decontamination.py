"""Benchmark passages in documents, found by exact pieces and bit-parallel edit distance.

An item that occurs with at most k edits, cut into k + 1 pieces, has a piece that occurs
unchanged. One automaton finds the pieces of all items in a text; around each hit, Myers'
bit-parallel recurrence finds the item's least edit distance to any passage there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.sources.tables import read_table

# Share of an item's characters that may differ.
ERROR_RATE = 0.05
# Shorter items must occur exactly, as whole words.
MIN_ITEM_CHARS = 30
# Items of fewer bytes are words like "the", which name no passage.
MIN_ITEM_BYTES = 6
# Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000
_MARKS = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower case, with each run of marks and white space made one space."""
    return _MARKS.sub(" ", text.lower()).strip()


def least_distance(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any substring of ``text``, and where that ends.

    Bits of the two integers hold the rises and falls of a whole column of the distance
    table, so each character of the text takes a fixed number of operations.
    """
    m = len(pattern)
    full, last = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    rises, falls, score = full, 0, m
    best = (m, 0)
    for end, c in enumerate(text, 1):
        match = where.get(c, 0) | falls
        diagonal = (((match & rises) + rises) ^ rises) | match
        up = falls | ~(diagonal | rises) & full
        down = rises & diagonal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
        up <<= 1
        rises = (down << 1 | ~(diagonal | up)) & full
        falls = up & diagonal & full
        if score < best[0]:
            best = (score, end)
    return best


class PassageFinder:
    """Finds which items occur in a text within their error budgets."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        import ahocorasick
        self.items, self._pieces = [], ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for key, text in items:
            budget = int(len(text) * error_rate)
            if len(text) < MIN_ITEM_CHARS:
                text, budget = f" {text} ", 0
            n = len(text)
            cuts = [n * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((key, text, budget))
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(place of the item, least distance) of every item within its budget."""
        if not self.items:
            return []
        text = f" {text} "
        windows: dict[int, list[tuple[int, int]]] = {}
        for end, (size, places) in self._pieces.iter(text):
            for item, offset in places:
                _, pattern, budget = self.items[item]
                start = end + 1 - size - offset - budget
                windows.setdefault(item, []).append((start, start + len(pattern) + 2 * budget))
        found = []
        for item, spans in windows.items():
            _, pattern, budget = self.items[item]
            spans.sort()
            joined = [list(spans[0])]
            for a, b in spans[1:]:
                if a <= joined[-1][0] + 2 * budget:  # hits of one passage
                    joined[-1][1] = max(b, joined[-1][1])
                else:
                    joined.append([a, b])
            distance = min(least_distance(pattern, text[max(0, a):b])[0] for a, b in joined)
            if distance <= budget:
                found.append((item, distance))
        return sorted(found)


def _blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[object, str]]]:
    """The usable items in blocks of bounded size, read from Spark one partition at a time."""
    block, size = [], 0
    for key, text in items.select(id_column, text_column).toLocalIterator():
        text = plain(text or "")
        if len(text.encode()) >= MIN_ITEM_BYTES:
            block.append((key, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


_FINDERS: dict[int, PassageFinder] = {}


def _finder(shipped) -> PassageFinder:
    """One automaton per worker and block of items."""
    if shipped.key not in _FINDERS:
        _FINDERS.clear()
        _FINDERS[shipped.key] = PassageFinder(shipped.items.value)
    return _FINDERS[shipped.key]


class _Shipped:
    """A broadcast block of items under a key that is the same in every task."""

    def __init__(self, spark: SparkSession, items: list):
        self.items = spark.sparkContext.broadcast(items)
        self.key = (spark.sparkContext.applicationId, self.items._jbroadcast.id())


def find_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", item_id_column: str = "item_id",
                  item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: ids and ``distance``.

    Texts are compared in lower case with marks made spaces. Null or empty texts contain
    nothing. Items under 30 plain characters must occur exactly, as whole words; those that are
    null or under 6 bytes are passed over. Repeated
    documents and items are each reported; empty tables give an empty result. Items are
    searched in blocks of bounded size, each in one pass over the documents.
    """
    spark = docs.sparkSession
    key_type = docs.schema[id_column].dataType.simpleString()
    item_type = items.schema[item_id_column].dataType
    schema = f"`{id_column}` {key_type}, item_id {item_type.simpleString()}, distance int"
    result = spark.createDataFrame([], schema)
    for block in _blocks(items, item_id_column, item_text_column):
        shipped = _Shipped(spark, block)

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            finder = _finder(shipped)
            for batch in batches:
                rows, keys, distances = [], [], []
                for row, text in enumerate(batch.column(1)):
                    for item, distance in finder.find(plain(text.as_py() or "")):
                        rows.append(row)
                        keys.append(finder.items[item][0])
                        distances.append(distance)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys),
                     pa.array(distances, pa.int32())] if rows else
                    [batch.column(0).slice(0, 0), pa.array([], _arrow(item_type)),
                     pa.array([], pa.int32())], [id_column, "item_id", "distance"])

        result = result.unionByName(docs.select(id_column, text_column).mapInArrow(run, schema))
    return result


def _arrow(data_type):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(data_type)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text",
                      item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text contains no benchmark item.

    The rules of ``find_passages`` hold. The test needs no ids, so rows with null or repeated
    ids are judged one by one.
    """
    place = docs.columns.index(text_column)
    for block in _blocks(items, item_id_column, item_text_column):
        shipped = _Shipped(docs.sparkSession, block)

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            finder = _finder(shipped)
            for batch in batches:
                clean = [not finder.find(plain(t.as_py() or "")) for t in batch.column(place)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_passages(read_table(spark, tables_dir, "documents"),
                         read_table(spark, tables_dir, "benchmark"))
