"""Readers for the landing and stored Parquet tables.

A folder of tables holds `landing_<table>.parquet` (raw batches, with batch_id and row_no) and
`stored_<table>.parquet` (what earlier loads wrote). A batch is a dict from batch table name to
DataFrame; a store snapshot is a dict from batch table name (plus "alerts") to DataFrame. Every reader
is lazy and declares the schema, so column pruning and batch_id filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import BATCH_TABLES, BY_STORED, STORED_TABLES, TABLES, landing_schema

Batch = dict[str, DataFrame]
Snapshot = dict[str, DataFrame]


def table_files(spark: SparkSession, root: str, tables: Iterable[str]) -> list[tuple[str, int, int]]:
    """The files of some tables of a folder (landing_customers, ...), each with its size and the time of its last change."""
    sc = spark.sparkContext
    found = []
    for table in tables:
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
        files = path.getFileSystem(sc._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def read_landing_table(spark: SparkSession, root: str, table: str,
                       batch_ids: Iterable[int] | None = None) -> DataFrame:
    spec = TABLES[table]
    df = spark.read.schema(landing_schema(spec)).parquet(f"{root}/{spec.landing}.parquet")
    if batch_ids is not None:
        df = df.filter(F.col("batch_id").isin(list(batch_ids)))
    return df


def read_landing(spark: SparkSession, root: str, batch_ids: Iterable[int] | None = None) -> Batch:
    """All five landing tables of a folder, optionally only some batches."""
    ids = list(batch_ids) if batch_ids is not None else None
    return {spec.name: read_landing_table(spark, root, spec.name, ids) for spec in BATCH_TABLES}


def read_stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table by its stored name (stored_customers, ...) or batch name (customers, ...)."""
    spec = BY_STORED.get(name) or TABLES.get(name)
    if spec is None:
        raise KeyError(f"unknown stored table: {name}")
    return spark.read.schema(spec.schema).parquet(f"{root}/{spec.stored}.parquet")


def read_store(spark: SparkSession, root: str) -> Snapshot:
    """All six stored tables of a folder, keyed by batch name ("customers", ..., "alerts")."""
    return {spec.name: read_stored_table(spark, root, spec.stored) for spec in STORED_TABLES}


def empty_store(spark: SparkSession) -> Snapshot:
    """A store with no history."""
    return {spec.name: spark.createDataFrame([], spec.schema) for spec in STORED_TABLES}
