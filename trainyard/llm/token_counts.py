"""Token counts of whole texts, kept in a table of counts by content digest.

A text's digest and the digest of the tokenizer file form the key of a stored
count. Texts whose key is stored are never encoded again; of the others, each
distinct text is encoded once and its count is appended to the table.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.llm.byte_level import SpecialTokens, is_plain_byte_level, pretokens, read_config
from trainyard.session import output_path
from trainyard.sources.tables import read_table

STORED = "digest string, n_tokens long, tokenizer string"
# Words remembered by a worker; the table is emptied when it is full, so memory stays bounded.
REMEMBERED_WORDS = 700_000


class _WordCounts(dict):
    """Tokens of a pre-token, asked of the library when it is first seen."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> int:
        n = len(self._encode(word, add_special_tokens=False).ids)
        if len(word) <= 64:
            self[word] = n
        return n


class TokenCounter:
    """Counts tokens as the library of a tokenizer file does, without truncation or padding.

    Byte-level files encode every pre-token on its own, so each distinct one is
    encoded once per worker. Other files encode whole texts.
    """

    def __init__(self, raw: bytes, kind: str):
        self._words = None
        if kind == "model":
            import sentencepiece
            processor = sentencepiece.SentencePieceProcessor(model_proto=raw)
            self._count = lambda text: len(processor.encode(text))
            return
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(raw.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = read_config(raw)
        if is_plain_byte_level(config):
            self._words, self._special = _WordCounts(tokenizer.encode), SpecialTokens(config)
            self._count = self._count_words
        else:
            self._count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)

    def _count_words(self, text: str) -> int:
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        return sum(1 if i % 2 else sum(map(self._words.__getitem__, pretokens(part)))
                   for i, part in enumerate(self._special.parts(text)))

    def __call__(self, text: str | None) -> int:
        return self._count(text) if text else 0


_COUNTERS: dict[str, TokenCounter] = {}


def _counter(key: str, raw: bytes, kind: str) -> TokenCounter:
    """One counter per worker and tokenizer, so that later tasks find its words known."""
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(raw, kind)
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, tokenizer_path: str, store: str, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``, ``digest``.

    ``tokenizer_path`` is a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece, read here and sent to the workers. ``store`` is a folder that all
    executors reach; counts found there are reused and new ones are appended.
    A null text counts as empty and has 0 tokens. Repeated rows are each returned. Rows with
    a null id are returned too. An empty table gives an empty result. Columns other than the
    two named ones are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as fh:
        raw = fh.read()
    version, kind = hashlib.sha256(raw).hexdigest(), tokenizer_path.rsplit(".", 1)[-1]
    shipped = spark.sparkContext.broadcast(raw)

    texts = docs.select(F.col(id_column).alias("_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    keyed = texts.select("_id", F.octet_length("_text").cast("long").alias("n_bytes"),
                         F.sha2("_text", 256).alias("digest"))
    # An empty append makes the folder readable before the first count is stored.
    spark.createDataFrame([], STORED).write.mode("append").parquet(store)

    def stored() -> DataFrame:
        # Two runs may store the same text; their counts are equal.
        return (spark.read.schema(STORED).parquet(store).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    # One row stands for each unknown digest, so only small rows are grouped and the texts
    # are dealt by the row id, which no copied text makes uneven.
    unknown = (keyed.groupBy("digest").agg(F.min("_id").alias("_first"))
               .join(stored(), "digest", "left_anti"))
    wanted = (texts.join(unknown, F.col("_id").eqNullSafe(F.col("_first")))
              .where(F.sha2("_text", 256) == F.col("digest")).select("digest", "_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(version, shipped.value, kind)
        for batch in batches:
            counts = pa.array([count(t.as_py()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["digest", "n_tokens"])

    (wanted.mapInArrow(encode, "digest string, n_tokens long")
     .withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(store))
    return keyed.join(stored(), "digest", "left").select(
        F.col("_id").alias(id_column), "n_bytes", "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"), "digest")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          store: str | None = None) -> DataFrame:
    """Byte-level BPE token counts of every document.

    Without ``store``, the counts go to a new folder, so every text is encoded; name a
    lasting folder to encode only texts that no earlier run has seen.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path,
                        store or output_path(spark, "token_counts", uuid.uuid4().hex))
