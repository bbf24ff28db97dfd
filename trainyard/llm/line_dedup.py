"""Removal of lines that repeat an earlier line, exactly or but for a few edits.

Exact repeats are found by hash, in short lines too; repeats with edits only among longer ones.
Two lines within k edits, each cut into k + 1 segments of one size, share a segment: the first
at the start, the last at the end, the others at nearly the same place. Each line is listed
under the hashes of its segments and of the substrings where another line's segment may have
moved. Pairs that meet are compared by a banded bit-parallel edit distance. Everything is a
DataFrame expression.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainyard.functions.joins import fits_broadcast
from trainyard.session import output_path
from trainyard.sources.tables import read_table

MAX_EDITS = 2
# Shorter lines are not compared by edits, as a few edits turn one into another.
MIN_CHARS = 30
# Bytes of letters and digits; short lines with fewer are blank, brackets or list marks such as "(viii)",
# which repeat for good reason.
MIN_WORD_BYTES = 6


# Lines whose lengths fall into one step have segments of one size.
LENGTH_STEP = 8
# Earliest lines under each segment that all others are compared with first.
LEADERS = 4


def _layout(max_edits: int) -> list[tuple[int, int]]:
    """(segment, move) of the substrings that a line is listed under.

    If only segment i of max_edits + 1 is untouched, each other one has taken one edit, so i
    edits at most have moved it. The first and the last are tied to their ends.
    """
    return [(i, move) for i in range(max_edits + 1)
            for move in (range(-i, i + 1) if i < max_edits else (0,))]


def segment_keys(line: Column, max_edits: int) -> Column:
    """Hashes of the substrings of ``_layout``; of two lines that share one, one did not move.

    Lines just above a step are also listed with the segment size of the step below, where
    lines a few edits shorter are.
    """
    length = F.length(line)

    def keys(step: Column) -> Column:
        size = F.floor(step * LENGTH_STEP / (max_edits + 1)).cast("int")
        return F.array(*[F.xxhash64(F.substring(
            line, (size * i + move if i < max_edits or i == 0 else length - size) + 1, size), F.lit(i), step)
            for i, move in _layout(max_edits)])

    step = F.floor(length / LENGTH_STEP).cast("int")
    return F.when(length % LENGTH_STEP < max_edits, F.concat(keys(step), keys(step - 1))).otherwise(keys(step))


def letter_parities(letters: Column) -> Column:
    """One bit for each of 64 groups of letters: whether the line has an odd number of them.

    One edit changes two bits at most.
    """
    return F.aggregate(letters, F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shared_start(a: Column, b: Column) -> Column:
    """How many letters two strings have in common at their start, by halving steps."""
    steps = F.array(*[F.lit(1 << i) for i in range(20, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        (F.length(a) >= n + step) & (F.substring(a, n + 1, step) == F.substring(b, n + 1, step)),
        n + step).otherwise(n))


def line_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Edit distance of two strings if at most ``max_edits``, else a larger number.

    What both have in common at either end is cut off before the rest is compared.
    """
    cut = lambda s: _let(_shared_start(s["a"], s["b"]), lambda n: F.struct(
        F.reverse(F.substring(s["a"], n + 1, F.length(s["a"]))).alias("a"),
        F.reverse(F.substring(s["b"], n + 1, F.length(s["b"]))).alias("b")))
    compare = lambda s: F.when(
        (F.length(s["a"]) == 0) | (F.length(s["b"]) == 0)
        | (F.abs(F.length(s["a"]) - F.length(s["b"])) > max_edits),
        F.greatest(F.length(s["a"]), F.length(s["b"])).cast("long") + F.when(
            F.least(F.length(s["a"]), F.length(s["b"])) > 0, max_edits).otherwise(0)).otherwise(
        _let(F.struct(F.split(s["a"], "").alias("a"), F.split(s["b"], "").alias("b")),
             lambda letters: banded_distance(letters["a"], letters["b"], max_edits)))
    return _let(_let(_let(F.struct(a.alias("a"), b.alias("b")), cut), cut), compare)


def banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Edit distance of two columns with arrays of letters if at most ``max_edits``, else a larger number.

    The lengths must differ by at most ``max_edits``. Of each column of the distance table
    only the band of 2 ``max_edits`` + 1 cells around the diagonal is kept, as two numbers
    whose bits hold its rises and falls.
    """
    k, full = max_edits, (1 << (2 * max_edits + 1)) - 1
    num = lambda x: F.lit(x).cast("long")
    inverse = lambda x: x.bitwiseXOR(num(full)).bitwiseAND(num(full))

    def step(state: Column, j: Column) -> Column:
        match = sum((F.when(F.get(a, j - k + i) == F.get(b, j), num(1 << i)).otherwise(num(0))
                     for i in range(2 * k + 1)), num(0))
        rises, falls = state["rises"], state["falls"]
        same = _let(match, lambda m: ((m.bitwiseAND(rises) + rises).bitwiseXOR(rises))
                    .bitwiseOR(m).bitwiseOR(falls).bitwiseAND(num(full)))
        return F.struct(same.alias("same"), rises.alias("rises"), falls.alias("falls"),
                        state["score"].alias("score"))

    def turn(state: Column) -> Column:
        same, rises, falls = state["same"], state["rises"], state["falls"]
        up = falls.bitwiseOR(inverse(same.bitwiseOR(rises)))
        down, moved = same.bitwiseAND(rises), F.shiftright(same, 1)
        return F.struct(down.bitwiseOR(inverse(moved.bitwiseOR(up))).alias("rises"),
                        moved.bitwiseAND(up).alias("falls"),
                        (state["score"] + 1 - F.shiftright(same, 2 * k)).alias("score"))

    start = F.struct(num(full ^ ((1 << k) - 1)).alias("rises"), num(0).alias("falls"),
                     num(k).alias("score"))
    # Along a diagonal distances never fall, and the last cells can take back 2 k of them.
    end = F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, lambda state, j: F.when(
        state["score"] > 3 * k, state).otherwise(_let(step(state, j), turn)))
    below = F.size(a) - F.size(b) + k  # the band's cells under the last letter of ``a``
    rest = lambda bits: F.bit_count(F.call_function(
        "shiftright", bits.bitwiseAND(num((1 << (2 * k)) - 1)), below)).cast("long")
    return F.aggregate(F.array(end), num(0),
                       lambda _, s: s["score"] - rest(s["rises"]) + rest(s["falls"]))


def drop_repeated_lines(docs: DataFrame, work_dir: str, id_column: str = "doc_id",
                        text_column: str = "text", max_edits: int = MAX_EDITS,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier line within ``max_edits`` edits.

    Lines come in the order of ids, then of their place in the text; the first of several
    alike stays. Lines under ``min_chars`` characters go only if they repeat one exactly, and
    always stay if their letters and digits take under ``MIN_WORD_BYTES`` bytes. All rows and columns are
    kept; a text whose lines all go becomes empty, and a null text stays null. Rows that
    repeat both id and text lose the same lines; null ids come first. ``lines_removed`` is
    added, replacing a column of that name. ``work_dir`` is a new folder that all executors
    reach; it holds the distinct lines.
    """
    spark = docs.sparkSession
    docs = docs.drop("lines_removed")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    key = [F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_text_hash")]
    lines = (docs.select(*key, F.posexplode(F.split(text_column, "\n")).alias("_at", "_line"))
             .where((F.length("_line") >= min_chars) | (F.octet_length(
                 F.regexp_replace("_line", r"[^\p{L}\p{N}]+", "")) >= MIN_WORD_BYTES))
             .select(F.struct("_id", "_text_hash", "_at").alias("_place"), "_line",
                     F.xxhash64("_line").alias("_hash"), F.xxhash64(F.lit(1), "_line").alias("_check")))

    # One row for each distinct longer line, with the substrings it is listed under.
    known = stored(lines.where(F.length("_line") >= min_chars).select(
        "_hash", "_place", segment_keys(F.col("_line"), max_edits).alias("keys")).groupBy("_hash").agg(
        F.min("_place").alias("first"), F.any_value("keys").alias("keys")), "known")
    listed = known.select("_hash", "first", F.posexplode("keys").alias("at", "key"))
    shared = listed.groupBy("key").agg(F.min("_hash").alias("least"), F.max("_hash").alias("most")).where(
        "least != most").select("key")
    listed = stored(listed.join(F.broadcast(shared) if fits_broadcast(shared) else shared, "key"), "listed")

    # The texts of those that share a substring with another line.
    met = listed.select("_hash").distinct()
    met = F.broadcast(met) if fits_broadcast(met) else met
    texts = stored(lines.join(met, "_hash").groupBy("_hash").agg(F.any_value("_line").alias("line")).withColumn(
        "parities", letter_parities(F.split("line", ""))), "lines")
    listed = stored(listed.join(texts.select("_hash", "parities"), "_hash"), "met")

    moved = [bool(move) for _, move in _layout(max_edits)]
    still = lambda at: ~F.get(F.array(*map(F.lit, moved)), F.col(at) % len(moved))
    alike = F.bit_count(F.col("one.parities").bitwiseXOR(F.col("two.parities"))) <= 2 * max_edits

    def repeating(asked: DataFrame, earlier: DataFrame) -> DataFrame:
        """Those lines of ``asked`` that are within the limit of one of the ``earlier`` lines before them."""
        pairs = asked.alias("one").join(earlier.alias("two"), (F.col("one.key") == F.col("two.key")) & (
            F.col("two.first") < F.col("one.first")) & (still("one.at") | still("two.at")) & alike).select(
            F.col("one._hash").alias("a"), F.col("two._hash").alias("b")).distinct()
        named = lambda name: texts.select(F.col("_hash").alias(name), F.col("line").alias(f"{name}_line"))
        return (pairs.join(named("a"), "a").join(named("b"), "b")
                .where(line_distance(F.col("a_line"), F.col("b_line"), max_edits) <= max_edits)
                .select(F.col("a").alias("_hash")).distinct())

    # One earlier line is enough. In a large group of lines alike, the first few settle nearly all
    # others; only what is left is compared with all that came before.
    order = Window.partitionBy("key").orderBy("first")
    leaders = listed.withColumn("order", F.row_number().over(order)).where(F.col("order") <= LEADERS).drop("order")
    settled = stored(repeating(listed, leaders), "settled")
    repeats = stored(settled.union(repeating(listed.join(settled, "_hash", "left_anti"), listed)), "repeats")
    repeats = repeats.withColumn("near", F.lit(True))

    places = lines.drop("_line")
    firsts = (places.groupBy("_hash", "_check").agg(F.min("_place").alias("first"), F.count("*").alias("times"))
              .join(repeats, "_hash", "left").where("near or times > 1"))
    removed = (places.join(firsts, ["_hash", "_check"])
               .where(F.col("near").isNotNull() | (F.col("_place") != F.col("first")))
               .groupBy("_place._id", "_place._text_hash").agg(F.collect_set("_place._at").alias("_gone")))
    # A row travels as one column, so that its columns may have any names.
    whole = docs.select(F.struct(*docs.columns).alias("row"), key[0].alias("id"), key[1].alias("text_hash"))
    joined = whole.join(removed, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_text_hash")), "left")
    text = F.col("row")[text_column]
    kept = F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("_gone", at))
    text = F.when(F.col("_gone").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[(text if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns],
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, output_path(spark, "line_dedup", uuid.uuid4().hex))
