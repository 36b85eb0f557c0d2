"""Reports kept up to date while landing rows stream in.

Each report is a streaming aggregation without a watermark: no row is ever dropped for arriving late,
and the state (one row per key) lives in the query's checkpoint, so a restart resumes without counting
anything twice. Each trigger's updated rows are appended with the trigger's epoch to a changelog
table; the current result is the latest changelog row of every key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import txn_date
from ledgerlens.operators.reports import success_rate_columns
from ledgerlens.schemas import TABLES, landing_schema
from ledgerlens.session import work_dir


def landing_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A landing table read as a stream of new files: `folder` holds landing_<table>*.parquet, each a file or a
    folder of part files."""
    spec = TABLES[table]
    reader = spark.readStream.schema(landing_schema(spec))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{spec.landing}*.parquet")


def _append_changes(out_dir: str):
    def write(df: DataFrame, epoch: int) -> None:
        df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(out_dir)
    return write


def run_changelog(aggregated: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    """Run an aggregating stream in update mode, appending each trigger's changed rows to `out_dir`."""
    writer = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_changes(out_dir)))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def latest(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Current result of a changelog: for each key, its row from the latest epoch."""
    changes = spark.read.schema(schema + ", epoch long").parquet(out_dir)
    newest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return changes.withColumn("__rn", F.row_number().over(newest)).filter("__rn = 1").drop("__rn", "epoch")


AUTH_RATE_STATE = "batch_id int, n_logins long, n_success long"
DAILY_TREND_STATE = "txn_date date, n_transactions long, total_amount decimal(25,2)"


def auth_success_counts(auth_logs: DataFrame) -> DataFrame:
    return auth_logs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_logins"),
        F.count_if(F.col("auth_status") == F.lit("SUCCESS")).alias("n_success"))


def daily_trend_counts(transactions: DataFrame) -> DataFrame:
    return (transactions.filter(F.col("ts").isNotNull())
            .groupBy(txn_date("ts").alias("txn_date"))
            .agg(F.count("amount").alias("n_transactions"),
                 F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(25,2)")).cast("decimal(25,2)")
                 .alias("total_amount")))


def stream_auth_success_rate(spark: SparkSession, landing_folder: str, work: str) -> DataFrame:
    """Per batch login success rate over the login stream; returns the current result."""
    out_dir, checkpoint = os.path.join(work, "changes"), os.path.join(work, "checkpoint")
    run_changelog(auth_success_counts(landing_stream(spark, landing_folder, "auth_logs")), out_dir, checkpoint)
    counts = latest(spark, out_dir, ["batch_id"], AUTH_RATE_STATE)
    return counts.select("batch_id", "n_logins", "n_success",
                         *success_rate_columns(F.col("n_logins"), F.col("n_success")))


def stream_daily_trend(spark: SparkSession, landing_folder: str, work: str) -> DataFrame:
    """Daily transaction count and total over the transaction stream; late rows update their own date."""
    out_dir, checkpoint = os.path.join(work, "changes"), os.path.join(work, "checkpoint")
    run_changelog(daily_trend_counts(landing_stream(spark, landing_folder, "transactions")), out_dir, checkpoint)
    return latest(spark, out_dir, ["txn_date"], DAILY_TREND_STATE)


def streaming_auth_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login success rate per batch, computed by streaming the folder's landing logins."""
    return stream_auth_success_rate(spark, data_dir, work_dir(spark, "stream-auth-rate"))


def streaming_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily transaction trend, computed by streaming the folder's landing transactions."""
    return stream_daily_trend(spark, data_dir, work_dir(spark, "stream-daily-trend"))
