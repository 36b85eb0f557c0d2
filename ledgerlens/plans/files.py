"""File jobs: write the landing batches as JSON Lines and read them back, and run the daily job on folders of JSON files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.common import DEFAULT_AS_OF
from ledgerlens.plans.load import DAILY, Settings, daily_report, load_landing
from ledgerlens.session import work_dir
from ledgerlens.sources.json_batch import batch_folders, read_array_batches, read_lines_table, write_lines
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_landing
from ledgerlens.sources.workspace import Workspace


def export_batches(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """Write every landing table of `data_dir` as JSON Lines under wire names, per table and batch."""
    return write_lines(read_landing(spark, data_dir), out_root)


def sink_json_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every landing table as JSON Lines and return the transactions as read back."""
    root = work_dir(spark, "json-lines")
    export_batches(spark, data_dir, root)
    return read_lines_table(spark, root, "transactions")


def load_json_folders(spark: SparkSession, root: str, store: Store, batch_ids: list[int] | None = None, settings: Settings = DAILY,
                      as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Run the daily job on the folders `<root>/<batch_id>/` of JSON files that are not loaded yet (all, or `batch_ids`).

    A missing or malformed file counts as a table without rows and never stops the run. Its status is stored
    when the batch is loaded, so a rerun reports the same. Input files are only read. Returns the daily report
    of every loaded batch with `file_status` (null for alerts).
    """
    wanted = batch_folders(spark, root) if batch_ids is None else batch_ids
    todo = sorted(set(wanted) - set(store.commits()))
    if todo:
        tables, status = read_array_batches(spark, root, Workspace(spark, purpose="json"), todo)
        store.write_file_status(status)
        load_landing(spark, lambda ids: tables, store, settings, todo, as_of)
    status = store.file_status().withColumnRenamed("status", "file_status").drop("n_rows")
    return daily_report(spark, store).join(status, on=["batch_id", "table_name"], how="left").select(
        "batch_id", "table_name", "file_status", "rows_in", "rows_clean", "issues", F.col("rows_loaded"))
