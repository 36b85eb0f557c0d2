"""Generation jobs: seeded related tables sized from a folder's stored tables.

Sizes follow the stored tables (as many customers, transactions and logins as are stored), so the
work grows with the data; the seed and `as_of` fix the output.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import generate
from ledgerlens.plans.common import DEFAULT_AS_OF
from ledgerlens.schemas import BATCH_TABLES, TABLES
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_stored_table
from ledgerlens.sources.workspace import Workspace

DEFAULT_SEED = 42


def _count(df: DataFrame) -> int:
    return df.count()


def gen_customers(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    stored = read_stored_table(spark, data_dir, "stored_customers")
    return generate.customers(spark, stored, _count(stored), seed, Workspace(spark, purpose="gen"))


def gen_devices(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return generate.devices(read_stored_table(spark, data_dir, "stored_customers"), seed, as_of,
                            Workspace(spark, purpose="gen"))


def gen_accounts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return generate.accounts(read_stored_table(spark, data_dir, "stored_customers"), seed,
                             Workspace(spark, purpose="gen"))


def gen_transactions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    n = _count(read_stored_table(spark, data_dir, "stored_transactions"))
    return generate.transactions(read_stored_table(spark, data_dir, "stored_accounts"),
                                 read_stored_table(spark, data_dir, "stored_devices"), n, seed, as_of,
                                 Workspace(spark, purpose="gen"))


def gen_auth_logs(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    n = _count(read_stored_table(spark, data_dir, "stored_auth_logs"))
    return generate.auth_logs(read_stored_table(spark, data_dir, "stored_customers"),
                              read_stored_table(spark, data_dir, "stored_devices"), n, seed, as_of,
                              Workspace(spark, purpose="gen"))


def gen_duplicate_keys(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reuse stored transaction ids at the transactions' rate."""
    txns = read_stored_table(spark, data_dir, "stored_transactions")
    return generate.duplicate_keys(txns, "transaction_id", generate.REUSE_RATES["transactions"], seed,
                                   Workspace(spark, purpose="gen"))


def generate_tables(spark: SparkSession, stored_customers: DataFrame, n_customers: int, n_transactions: int,
                    n_logins: int, seed: int, as_of: dt.datetime, ws: Workspace) -> dict[str, DataFrame]:
    """Five related input tables of one batch: customers, then their devices and accounts, then
    transactions and logins over those."""
    customers = ws.stash(generate.customers(spark, stored_customers, n_customers, seed, ws), "gen-customers")
    owners = customers.select("customer_id").distinct()
    devices = ws.stash(generate.devices(owners, seed, as_of, ws), "gen-devices")
    accounts = ws.stash(generate.accounts(owners, seed, ws), "gen-accounts")
    unique_accounts = accounts.dropDuplicates(["account_id"])
    unique_devices = devices.dropDuplicates(["device_id"])
    txns = generate.transactions(unique_accounts, unique_devices, n_transactions, seed, as_of, ws)
    logins = generate.auth_logs(owners, unique_devices, n_logins, seed, as_of, ws)
    return {"customers": customers, "devices": devices, "accounts": accounts, "transactions": txns,
            "auth_logs": logins}


def write_as_landing(tables: dict[str, DataFrame], out_dir: str, batch_id: int) -> dict[str, str]:
    """Write generated tables in the landing layout: the table's columns, batch_id and row_no."""
    paths = {}
    for spec in BATCH_TABLES:
        path = f"{out_dir}/{spec.landing}.parquet"
        tables[spec.name].select(*spec.names, F.lit(batch_id).alias("batch_id"),
                                 F.col("row_index").alias("row_no")).write.mode("errorifexists").parquet(path)
        paths[spec.name] = path
    return paths


def generate_batch(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Generate a batch as large as the stored tables and write it as landing tables; returns row counts."""
    stored = read_stored_table(spark, data_dir, "stored_customers")
    n_c = _count(stored)
    ws = Workspace(spark, purpose="gen-batch")
    tables = generate_tables(spark, stored, n_c, 5 * n_c, 3 * n_c, seed, as_of, ws)
    out = work_dir(spark, "generated")
    paths = write_as_landing(tables, out, 1)
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(TABLES[name].landing).alias("table_name"), "n_rows") for name, p in paths.items()]
    return reduce(DataFrame.unionByName, parts)
