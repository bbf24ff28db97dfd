"""Session settings and the shared folders that jobs write to.

Jobs never choose a machine-local folder on a cluster: tables that cut lineage or
hold results live under the shared folder named by ``spark.checkpoint.dir`` (or
``spark.trainyard.outputDir`` when set). Only a local-mode session without either
setting gets a fresh temporary folder, which keeps unit tests self-contained.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.trainyard.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time, UTC keeps timestamp arithmetic reproducible.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "trainyard",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs write (results, cut lineage, stream state).

    Reads ``spark.trainyard.outputDir``, then ``spark.checkpoint.dir`` from the session.
    A local session with neither gets one temporary folder per session.
    """
    for key in (OUTPUT_DIR_KEY, CHECKPOINT_DIR_KEY):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} (or {OUTPUT_DIR_KEY}) to a folder every executor can reach")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="trainyard-")
    return _LOCAL_FALLBACK[key]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``output_path(spark, "als_report", "user_factors")``."""
    return "/".join([shared_dir(spark), "trainyard", *parts])


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote in this run and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query inside the block as soon as it ends.

    Otherwise they stay until the driver's garbage collection, and a fit of many steps fills the disks.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD checkpoints (used by ALS and ``DataFrame.checkpoint``) have a home."""
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.checkpointDir()
    if current.isDefined():
        return current.get()
    target = spark.conf.get(CHECKPOINT_DIR_KEY, None) or os.path.join(shared_dir(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return target
