"""Words of many texts at a time, as bytes, cut by a table of what each byte does."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# These bytes occur in no UTF-8 text, so they can stand between words.
TEXT_END, BREAK = b"\xff", b"\xfe"
PART_BYTES = 1 << 20
BITMAP_BITS = 1 << 26
_BUCKET_BITS = 1 << 15


def byte_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """A table for ``cut_words``: A-Z become lower case, ``spaces`` part words, and each of
    ``breaks`` parts words and leaves a ``BREAK``."""
    table = bytearray(bytes(range(256)).lower())
    for byte in spaces:
        table[byte] = 0x20
    for byte in breaks:
        table[byte] = BREAK[0]
    return bytes(table)


def cut_words(texts: pa.Array, table: bytes) -> Iterator[tuple[int, int, list[bytes]]]:
    """First row, row behind the last, and words of about a megabyte of text at a time.

    Each text ends with a ``TEXT_END``; null texts are empty. No text is split. The table
    must turn all white space of ASCII into spaces or breaks.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    first, held = 0, 0
    for row, size in enumerate(sizes):
        held += size
        if held >= PART_BYTES or row + 1 == len(sizes):
            part = texts.slice(first, row + 1 - first).cast(pa.large_binary()).to_pylist()
            data = b"".join(piece for text in part for piece in ((text or b"").translate(table), b" \xff "))
            yield first, row + 1, data.replace(BREAK, b" \xfe ").split()
            first, held = row + 1, 0


def checksum_bitmap(checksums: DataFrame) -> bytes:
    """A bitmap of ``BITMAP_BITS`` bits, set where the one column of ``checksums`` says.

    Its size never depends on the data. Tasks use it to leave out most of what a later join
    would drop; a bit that other values have set lets a few rows more through.
    """
    bit = checksums.select((F.col(checksums.columns[0]) % BITMAP_BITS).alias("bit"))
    buckets = bit.groupBy(F.expr(f"bit div {_BUCKET_BITS}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % _BUCKET_BITS).alias("bits"))
    bitmap = bytearray(BITMAP_BITS // 8)
    for row in buckets.toLocalIterator():
        at = row["bucket"] * _BUCKET_BITS // 8
        bitmap[at:at + len(row["bits"])] = row["bits"]
    return bytes(bitmap)


def in_bitmap(bitmap: bytes, checksums: np.ndarray) -> np.ndarray:
    """Whether the bits of non-negative checksums are set."""
    bit = checksums % BITMAP_BITS
    return (np.frombuffer(bitmap, np.uint8)[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def word_checksums(words: list[bytes]) -> np.ndarray:
    """The CRC-32 of each word, as Spark's ``crc32`` gives it."""
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))
