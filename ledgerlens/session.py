"""Spark session settings and shared working folders.

Jobs that write intermediate or final tables put them under the folder the cluster names in
`spark.checkpoint.dir`, which is shared storage on a cluster. Only a local session without that setting
gets a fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every ledgerlens job relies on: adaptive execution re-plans joins from runtime sizes
# (broadcasting only sides measured below the threshold and splitting skewed partitions), the session
# clock is UTC so timestamps never shift, and ANSI mode makes bad casts fail loudly unless try_cast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# For jobs whose tables are mostly keys. Parquet packs these ten times and more, so by the size of their files Spark would take
# large tables for small ones, broadcast them through the driver and give each task too many rows to aggregate. The same holds
# for shuffled keys. Tables written on the way are packed more tightly than by default.
KEY_TABLES_CONF = {
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> None:
    """Set the runtime SQL settings ledgerlens relies on in an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


@contextmanager
def session_settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Runtime SQL settings that hold for the queries planned inside the block."""
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables, set for local sessions when absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerlens/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so Python file APIs can use a path Spark returned."""
    return path[5:] if path.startswith("file:") else path


def is_local_fs(path: str) -> bool:
    return path.startswith("file:") or path.startswith("/") or os.path.isabs(path)
