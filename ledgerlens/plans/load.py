"""Loading and the daily job: validate, audit and append batch after batch.

`run_batches` is the daily job. Batches run in batch_id order; for batch b the store is the stored
tables plus everything committed for batches before b. Each batch is validated, its clean rows are
audited, the store's constraints are checked (violating rows are withheld with every row left without
a parent), and the rest is appended with the alerts, parents first, as one committed unit. Quality
issues never stop the run. A batch already committed is skipped, so rerunning the job, or any batch,
changes nothing.

All pending batches are decided by one plan (see `ledgerlens.plans.daily`), which gives each batch
exactly the result of running it alone against the store grown by the batches before it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import constraints, quality
from ledgerlens.plans import daily
from ledgerlens.plans.common import DEFAULT_AS_OF
from ledgerlens.schemas import BATCH_TABLES, STORED_TABLES, TABLES, TRANSACTIONS, landing_schema
from ledgerlens.session import KEY_TABLES_CONF, work_dir
from ledgerlens.sources.store import Store, commits_frame, create_tables as create_store_tables
from ledgerlens.sources.tables import read_landing, read_landing_table, read_store, read_stored_table, table_files
from ledgerlens.sources.workspace import Workspace

log = logging.getLogger(__name__)

Settings = daily.Settings
DAILY = daily.DAILY
LOAD_ONLY = daily.LOAD_ONLY
STORE_AWARE = daily.STORE_AWARE
COUNT_FIELDS = daily.COUNT_FIELDS


def batch_ids_of(batch: dict[str, DataFrame]) -> list[int]:
    """The batch ids present in any landing table (one small row per batch)."""
    ids = reduce(DataFrame.union, [df.select("batch_id") for df in batch.values()]).distinct()
    return sorted(r.batch_id for r in ids.collect())


def run_batches(spark: SparkSession, data_dir: str, store: Store, settings: Settings = DAILY,
                batch_ids: Iterable[int] | None = None, as_of: dt.datetime | str = DEFAULT_AS_OF,
                after_write: Callable[[str], None] | None = None) -> list[int]:
    """Run the landing batches of `data_dir` (all, or `batch_ids`) not yet committed; returns them.

    By default each batch is validated and audited against the store grown by the batches before it;
    with LOAD_ONLY against the store as it stood before the run, and only the load's constraints are
    checked against the grown store. Batches already committed are skipped; the rest must all come
    after them, as batches are loaded in order.

    A run that stopped is taken up where it was if it is started again with the same files, settings and store:
    what it had decided is read back, and only the load is written anew.
    """
    files = table_files(spark, data_dir, [s.landing for s in BATCH_TABLES])
    if store.base_dir:
        files += table_files(spark, store.base_dir, [s.stored for s in STORED_TABLES])
    return load_landing(spark, lambda ids: read_landing(spark, data_dir, ids), store, settings, batch_ids, as_of, after_write, files)


def load_landing(spark: SparkSession, read: Callable[[list[int] | None], dict[str, DataFrame]], store: Store,
                 settings: Settings = DAILY, batch_ids: Iterable[int] | None = None, as_of: dt.datetime | str = DEFAULT_AS_OF,
                 after_write: Callable[[str], None] | None = None, files: list[tuple[str, int, int]] | None = None) -> list[int]:
    """`run_batches` over any source: `read` returns the landing tables of some batches, or of all for None. A stopped run
    is taken up only if `files` lists all that is read, with sizes and times."""
    wanted = batch_ids_of(read(None)) if batch_ids is None else sorted(batch_ids)
    done = store.commits()
    todo = [b for b in wanted if b not in done]
    if not todo:
        return []
    if done and min(todo) < max(done):
        raise ValueError(f"batch {min(todo)} comes before committed batch {max(done)}; load batches in order")
    inputs = None if files is None else (files, store.root, sorted((b, c["attempt"]) for b, c in done.items()), sorted(store.appends().items()))
    return daily.run_days(spark, read(todo), store, todo, settings, as_of, after_write, inputs)


COUNTS_JSON = ", ".join(
    f"{t} struct<{', '.join(f'{k}: bigint' for k in COUNT_FIELDS)}>"
    for t in daily.COUNT_TABLES)


def batch_counts(spark: SparkSession, store: Store) -> DataFrame:
    """Per committed batch and table, the counts recorded at commit: batch_id, table_name, and the
    count fields. Read from the commit markers, so a rerun reports exactly the same rows."""
    commits = commits_frame(spark, store)
    parsed = commits.select("batch_id", F.from_json("counts", COUNTS_JSON).alias("c"))
    names = list(daily.COUNT_TABLES)
    rows = parsed.select("batch_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("table_name"), *[F.col(f"c.{n}.{k}").alias(k) for k in COUNT_FIELDS])
        for n in names])))
    return rows


def daily_report(spark: SparkSession, store: Store) -> DataFrame:
    counts = batch_counts(spark, store)
    return counts.select(
        "batch_id",
        F.when(F.col("table_name") == "alerts", F.lit("risk_alerts")).otherwise(F.col("table_name")).alias(
            "table_name"),
        "rows_in", "rows_clean", "issues", "rows_loaded")


def run_daily_batch(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The daily job over every landing batch of `data_dir`, into a new store over its stored tables."""
    store = Store(spark, work_dir(spark, "store"), base_dir=data_dir)
    run_batches(spark, data_dir, store, DAILY, as_of=as_of)
    return daily_report(spark, store)


def load_batch(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Load every batch's clean rows and alerts into a new store over the folder's stored tables."""
    store = Store(spark, work_dir(spark, "store"), base_dir=data_dir)
    run_batches(spark, data_dir, store, LOAD_ONLY, as_of=as_of)
    counts = batch_counts(spark, store)
    stored_name = F.concat(F.lit("stored_"), F.col("table_name"))
    return counts.select("batch_id", stored_name.alias("table_name"), "rows_loaded", "rows_withheld")


def stored_table_sizes(spark: SparkSession, store: Store) -> DataFrame:
    """Per stored table: rows and distinct primary keys as the store now stands."""
    snap = store.snapshot()
    parts = [snap[s.name].agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(s.pk).alias("n_keys"))
             .select(F.lit(s.stored).alias("table_name"), "n_rows", "n_keys") for s in STORED_TABLES]
    return reduce(DataFrame.unionByName, parts)


# The load's building blocks as jobs over a folder of tables (stored tables as given)

def _clean_all(spark: SparkSession, data_dir: str, workspace: Workspace) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    store = read_store(spark, data_dir)
    checked = quality.validate(read_landing(spark, data_dir), store, workspace)
    return {s.name: quality.clean_rows(checked, s.name) for s in BATCH_TABLES}, store


def load_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = Workspace(spark, purpose="clean", conf=KEY_TABLES_CONF)
    clean, store = _clean_all(spark, data_dir, workspace)
    return workspace.stash(constraints.load_violations(clean, store).select(*constraints.VIOLATION_COLUMNS), "violations")


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = Workspace(spark, purpose="clean", conf=KEY_TABLES_CONF)
    clean, store = _clean_all(spark, data_dir, workspace)
    violations = workspace.stash(constraints.load_violations(clean, store), "violations")
    _, withheld = constraints.withhold(clean, store, violations)
    return workspace.stash(withheld, "withheld")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.conform(read_landing_table(spark, data_dir, "transactions"), TRANSACTIONS)


def dq_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [constraints.column_violations(read_landing_table(spark, data_dir, s.name), s) for s in BATCH_TABLES]
    return reduce(DataFrame.unionByName, parts)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    devices = read_landing_table(spark, data_dir, "devices")
    return constraints.apply_defaults(devices, TABLES["devices"]).select("batch_id", "row_no", "is_verified")


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six stored tables in a new store folder, with the columns and types that the folder's own tables have;
    running it again changes nothing."""
    root = work_dir(spark, "catalog")
    schemas = {s.stored: spark.read.parquet(f"{data_dir}/{s.stored}.parquet").schema for s in STORED_TABLES}
    create_store_tables(spark, root, schemas=schemas)
    return create_store_tables(spark, root, schemas=schemas)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch and report how the stored logins grew: rows before, appended and after. A login beyond the
    store's column limits fails the job before anything is appended."""
    store = Store(spark, work_dir(spark, "store"), base_dir=data_dir)
    run_batches(spark, data_dir, store, replace(LOAD_ONLY, strict_tables=("auth_logs",)))
    spec = TABLES["auth_logs"]
    before = read_stored_table(spark, data_dir, spec.stored).select(F.count(F.lit(1))).scalar()
    appended = store.appended(spec)
    added = (appended.select(F.count(F.lit(1))).scalar() if appended is not None
             else F.lit(0).cast("long"))
    after = store.snapshot()[spec.name].select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(F.lit(spec.stored).alias("table_name"), before.alias("rows_before"),
                                 added.alias("rows_appended"), after.alias("rows_after"))


def append_rows(spark: SparkSession, store: Store, table: str, rows: DataFrame, batch_id: int) -> int:
    """Append rows to one stored table all or nothing and return how many were added.

    The rows (with batch_id and row_no) are checked against the column limits and the store's keys
    first, against everything the store holds; any violation raises before anything is written. There is no
    upsert. Each table of a batch can be appended once: repeating the call adds nothing and returns 0.
    """
    spec = TABLES[table]
    if (batch_id, table) in store.appends() or rows.isEmpty():
        return 0
    grown = store.snapshot()
    bad = constraints.column_violations(rows, spec).unionByName(
        constraints.table_violations(spec, rows, grown[spec.name],
                                     {p: spark.createDataFrame([], landing_schema(TABLES[p])) for p in TABLES},
                                     grown)
        .select("table_name", "batch_id", "row_no", F.col("column_name"), "constraint"))
    if not bad.isEmpty():
        raise ValueError(f"rows break the constraints of {spec.stored}; nothing was appended")
    attempt = store.new_attempt()
    store.write_batches(spec, attempt, constraints.conform(rows, spec).withColumn("batch_id", F.lit(batch_id)))
    n = store.appended(spec, attempts={None: {attempt}}).count()
    store.commit_append(attempt, [batch_id], table)
    return n


def store_aware_counts(spark: SparkSession, store: Store) -> DataFrame:
    report = batch_counts(spark, store)
    name = F.when(F.col("table_name") == "alerts", F.lit("risk_alerts")).otherwise(F.col("table_name"))
    return report.select("batch_id", name.alias("table_name"), "rows_in", "rows_clean", "rows_loaded", "rows_withheld")


def run_store_aware_batches(spark: SparkSession, data_dir: str, settings: Settings = STORE_AWARE,
                            as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The daily job for a bank with existing customers: batches may refer to what the store holds, a first copy
    stays, the daily limit holds per calendar day, and text too long for the store is withheld."""
    store = Store(spark, work_dir(spark, "store"), base_dir=data_dir)
    run_batches(spark, data_dir, store, settings, as_of=as_of)
    return store_aware_counts(spark, store)


def daily_job_withheld_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Run the daily job and return the clean rows and alerts that its loads left out, each with the reason."""
    store = Store(spark, work_dir(spark, "store"), base_dir=data_dir)
    run_batches(spark, data_dir, store, as_of=as_of)
    return store.withheld()
