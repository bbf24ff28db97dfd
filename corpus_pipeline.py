"""A training corpus from raw documents, in five stages.

Toxic documents go, repeated lines go, one document of each near-duplicate class stays,
documents that hold benchmark items go, and the rest is encoded as token ids. Each stage
takes (spark, docs, tables_dir); ``docs`` is what the stage before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.llm import bpe_codec, decontamination, line_dedup, near_duplicates, toxicity
from trainyard.session import output_path
from trainyard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half.

    The model learns from the table ``labels``, but for the held-out fifth, on which the
    filter can be measured.
    """
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.held_out())
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_texts(docs, model, score_column="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier line already holds."""
    kept = line_dedup.drop_repeated_lines(docs, output_path(spark, "corpus", uuid.uuid4().hex))
    kept = kept.drop("lines_removed")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, output_path(spark, "corpus", uuid.uuid4().hex))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with digests that prove the round trip."""
    return bpe_codec.encode_texts(docs, bpe_codec.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
