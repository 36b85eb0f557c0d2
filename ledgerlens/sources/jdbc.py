"""Relational database source and sink over JDBC.

Appends go through Spark's JDBC writer in batches of `batchsize` rows per statement; each partition
commits on its own, so a JDBC append is not atomic (check constraints first, as the loader does).
Reads split the table into ranges of a numeric key so executors read in parallel; the bounds come
from one MIN/MAX query pushed down to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batchsize: int = 10_000, partitions: int | None = None) -> None:
    out = df.repartition(partitions) if partitions else df
    (out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", str(batchsize)).options(**(properties or {})).save())


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = (spark.read.format("jdbc").option("url", url).option("dbtable", query)
           .options(**(properties or {})).load().first())
    return (row["lo"], row["hi"]) if row else (None, None)


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table split into `num_partitions` ranges of `column`; rows outside the bounds still land
    in the first or last range, so none is lost."""
    lo, hi = key_bounds(spark, url, table, column, properties)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", column).option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1)).option("numPartitions", str(num_partitions)).load())
