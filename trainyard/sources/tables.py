"""Typed Parquet tables the jobs read, one file or folder per table name.

Reads declare the columns each job needs, so scans prune to them and filters on
plain columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "ratings": ["user_id", "item_id", "rating", "ts"],
    "rating_lines": ["line_id", "dataset", "file", "line"],
    "point_lines": ["line_id", "dataset", "line"],
    "libsvm_lines": ["line_id", "dataset", "line"],
    "dense_points": ["point_id", "dataset", "label", "features"],
    "sparse_points": ["point_id", "dataset", "label", "num_features", "indices", "values"],
    "user_factors": ["id", "features"],
    "item_factors": ["id", "features"],
    "linear_weights": ["model", "class_id", "feature_idx", "weight"],
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its known columns selected."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
