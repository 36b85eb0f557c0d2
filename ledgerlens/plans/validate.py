"""Validation jobs over a folder of tables: verdicts, issue log, clean rows, quarantine and summaries.

Each batch is validated on its own against the stored tables as given. `validate_to` writes every
output of a run (verdicts, clean rows per table and batch, quarantined rows with their rule, the issue
log and the per-table summary); the other jobs each return one view of the same checks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import quality
from ledgerlens.schemas import BATCH_TABLES, TABLES, landing_schema
from ledgerlens.session import KEY_TABLES_CONF, work_dir
from ledgerlens.sources.quarantine import QUARANTINE_SCHEMA, write_quarantine
from ledgerlens.sources.tables import read_landing, read_landing_table, read_store
from ledgerlens.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass
class Validation:
    checked: quality.Checked
    stored_fk: DataFrame
    issues: DataFrame
    batch_ids: DataFrame


ISSUES_SCHEMA = ("table_name string, row_no long, rule string, column_name string, value string, "
                 "message string, batch_id int")


def read_issues(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ISSUES_SCHEMA).parquet(path)


def run_checks(spark: SparkSession, data_dir: str, batch_ids=None) -> Validation:
    batch = read_landing(spark, data_dir, batch_ids)
    store = read_store(spark, data_dir)
    checked = quality.validate(batch, store, Workspace(spark, purpose="validate", conf=KEY_TABLES_CONF))
    stored_fk = quality.stored_foreign_key_issues(checked)
    issues = quality.issue_log(checked, stored_fk)
    ids = reduce(DataFrame.union, [batch[s.name].select("batch_id") for s in BATCH_TABLES]).distinct()
    return Validation(checked, stored_fk, issues, ids)


def _child_rows(v: Validation, rule: str | tuple[str, ...]) -> DataFrame:
    rules = (rule,) if isinstance(rule, str) else rule
    parts = [v.checked.decisions[s.name].filter(F.col("rule").isin(*rules))
             .select(F.lit(s.name).alias("table_name"), "batch_id", "row_no", "rule", "column_name", "value")
             for s in BATCH_TABLES if s.name != "customers"]
    return reduce(DataFrame.unionByName, parts)


def dq_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    v = run_checks(spark, data_dir)
    parts = [v.checked.decisions[s.name].filter(F.col("rule") == quality.MISSING)
             .select(F.lit(s.name).alias("table_name"), "batch_id", "row_no", "column_name")
             for s in BATCH_TABLES]
    return reduce(DataFrame.unionByName, parts)


def dq_trim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_landing_table(spark, data_dir, "customers")
    return quality.prepare(customers, TABLES["customers"]).select("batch_id", "row_no", "national_id")


def dq_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    v = run_checks(spark, data_dir)
    return v.checked.decisions["customers"].filter(F.col("rule") == quality.FORMAT).select(
        "batch_id", "row_no", F.col("value").alias("national_id"))


def dq_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    v = run_checks(spark, data_dir)
    return v.checked.decisions["customers"].filter(F.col("rule") == quality.DUPLICATE).select(
        "batch_id", "row_no", "column_name", "value")


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _child_rows(run_checks(spark, data_dir), quality.DUPLICATE).select(
        "table_name", "batch_id", "row_no", F.col("value").cast("long").alias("value"))


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _child_rows(run_checks(spark, data_dir), (quality.FOREIGN_KEY, quality.PARENT_NOT_LOADED)).select(
        "table_name", "batch_id", "row_no", "rule", "column_name", F.col("value").cast("long").alias("value"))


def dq_existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _child_rows(run_checks(spark, data_dir), quality.EXISTS).select(
        "table_name", "batch_id", "row_no", F.col("value").cast("long").alias("value"))


def dq_existing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    v = run_checks(spark, data_dir)
    return v.checked.decisions["customers"].filter(F.col("rule") == quality.EXISTS).select(
        "batch_id", "row_no", "column_name", "value")


def dq_stored_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(spark, data_dir).stored_fk


def dq_issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(spark, data_dir).issues


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    v = run_checks(spark, data_dir)
    return quality.summary(v.checked, v.issues, v.batch_ids)


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and table: every landing row is clean, rejected or a removed original."""
    v = run_checks(spark, data_dir)
    rows = quality.verdict_rows(v.checked)
    out = rows.groupBy("batch_id", "table_name").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("verdict") == quality.CLEAN).alias("rows_clean"),
        F.count_if(F.col("verdict") == quality.REJECTED).alias("rows_rejected"),
        F.count_if(F.col("verdict") == quality.COPY_OF_REJECTED).alias("rows_removed"))
    return out.withColumn("balanced", F.col("rows_in") == F.col("rows_clean") + F.col("rows_rejected")
                          + F.col("rows_removed"))


def issue_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues per batch, table and rule, with the share of the table's landing rows they name."""
    v = run_checks(spark, data_dir)
    sizes = quality.verdict_rows(v.checked).groupBy("batch_id", "table_name").agg(
        F.count(F.lit(1)).alias("__rows"))
    counts = v.issues.groupBy("batch_id", "table_name", "rule").agg(
        F.count(F.lit(1)).alias("n_issues"), F.count_distinct("row_no").alias("n_rows"))
    return (counts.join(sizes, on=["batch_id", "table_name"], how="left")
            .withColumn("share", F.col("n_rows") / F.col("__rows")).drop("__rows"))


def duplicate_key_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and landing table: rows whose primary key already occurred at a smaller row_no."""
    batch = read_landing(spark, data_dir)
    parts = []
    for spec in BATCH_TABLES:
        df = batch[spec.name]
        first = (df.filter(F.col(spec.pk).isNotNull()).groupBy("batch_id", spec.pk)
                 .agg(F.min("row_no").alias("__first")))
        marked = df.join(first, on=["batch_id", spec.pk], how="left")
        parts.append(marked.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(spec.pk).isNull()).alias("n_null_keys"),
            F.count_if(F.col("row_no") > F.col("__first")).alias("n_repeats"),
        ).withColumn("table_name", F.lit(spec.name)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("batch_id", "table_name", "n_rows", "n_null_keys", "n_repeats",
                      (F.col("n_repeats") / F.col("n_rows")).alias("repeat_share"))


def validate_to(spark: SparkSession, data_dir: str, out_dir: str, batch_ids=None) -> dict[str, str]:
    """Validate the batches of `data_dir` (all, or `batch_ids`) and write every output under `out_dir`.

    Layout: verdicts/ (partitioned by table_name), clean/<table>/ and quarantine/<table>/ (partitioned by
    batch_id), issues/ and summary/. The verdict table is written first and the other outputs are
    views of it, so the checks run once.
    """
    v = run_checks(spark, data_dir, batch_ids)
    paths = {"verdicts": f"{out_dir}/verdicts", "summary": f"{out_dir}/summary"}
    checked = v.checked
    issues = v.issues
    paths.update(write_quarantine(checked, issues, f"{out_dir}/quarantine"))
    quality.verdict_rows(checked).select(*quality.VERDICT_COLUMNS).write.mode("errorifexists").option(
        "compression", "zstd").partitionBy("table_name").parquet(paths["verdicts"])
    for spec in BATCH_TABLES:
        clean_path = f"{out_dir}/clean/{spec.name}"
        quality.clean_rows(checked, spec.name).write.mode("errorifexists").option("compression", "zstd").partitionBy(
            "batch_id").parquet(clean_path)
        paths[f"clean/{spec.name}"] = clean_path
    quality.summary(checked, read_issues(spark, paths["issues"]), v.batch_ids).write.mode(
        "errorifexists").parquet(paths["summary"])
    return paths


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every batch, write all outputs, and return one verdict row per landing row."""
    out_dir = work_dir(spark, "validation")
    paths = validate_to(spark, data_dir, out_dir)
    return spark.read.parquet(paths["verdicts"]).select(*quality.VERDICT_COLUMNS)


def dq_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, write the clean rows per table and batch, and return the kept rows' identities."""
    out_dir = work_dir(spark, "clean")
    paths = validate_to(spark, data_dir, out_dir)
    parts = [spark.read.schema(landing_schema(s)).parquet(paths[f"clean/{s.name}"])
             .select(F.lit(s.name).alias("table_name"), "batch_id", "row_no")
             for s in BATCH_TABLES]
    return reduce(DataFrame.unionByName, parts)


def sink_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, write rejected rows per table and batch with the issue log beside them, and return the
    quarantined rows as read back."""
    out_dir = work_dir(spark, "quarantine")
    paths = validate_to(spark, data_dir, out_dir)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(paths["quarantine"]).select(
        "table_name", "batch_id", "row_no", "rule", "record")
