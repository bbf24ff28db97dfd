"""Batch ingest of text lines into typed tables, with a quarantine for bad lines.

Each run replaces both tables as a whole, so running again or resuming after a
stop leaves exactly one copy of every line: Spark's commit protocol publishes a
table only when its write job completes, and the next run overwrites whatever
an interrupted one left behind. Classified lines are cached once so the typed
table and the quarantine come from the same parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class IngestResult:
    """Where an ingest wrote its typed table and quarantine, and both read back."""

    typed_path: str
    quarantine_path: str
    typed: DataFrame
    quarantine: DataFrame


def write_split(classified: DataFrame, valid: Column, typed_cols: list, quarantine_cols: list,
                out_dir: str) -> IngestResult:
    """Write valid lines to ``<out_dir>/typed`` and others to ``<out_dir>/quarantine``,
    both partitioned by dataset and replacing an earlier run's output."""
    spark = classified.sparkSession
    typed_path, quarantine_path = f"{out_dir}/typed", f"{out_dir}/quarantine"
    cached = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = cached.where(valid).select(*typed_cols), cached.where(~valid).select(*quarantine_cols)
        for rows, path in ((good, typed_path), (bad, quarantine_path)):
            # Static: partitions that this run no longer fills must not outlive it.
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("dataset").parquet(path))
    finally:
        cached.unpersist()
    return IngestResult(typed_path, quarantine_path, spark.read.schema(good.schema).parquet(typed_path),
                        spark.read.schema(bad.schema).parquet(quarantine_path))


def count_by_dataset(df: DataFrame, name: str) -> DataFrame:
    """Rows per dataset, in a column called ``name``."""
    return df.groupBy("dataset").agg(F.count(F.lit(1)).cast("bigint").alias(name))
