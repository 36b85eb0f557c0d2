"""Report jobs over the stored tables of a folder, and the refresh of every report of the page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import reports
from ledgerlens.plans.load import run_batches
from ledgerlens.schemas import STORED_TABLES
from ledgerlens.session import work_dir
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_store, read_stored_table

STORED_NAMES = [(s.stored, s.name) for s in STORED_TABLES]


def scan_stored_table(spark: SparkSession, data_dir: str, name: str = "stored_accounts") -> DataFrame:
    """Every row and column of one stored table, by name; an unknown name raises KeyError."""
    return read_stored_table(spark, data_dir, name)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_counts(read_store(spark, data_dir), STORED_NAMES)


def devices_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.devices_per_customer(read_stored_table(spark, data_dir, "stored_devices"))


def device_verification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.device_verification_counts(read_stored_table(spark, data_dir, "stored_devices"))


def account_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_type_counts(read_stored_table(spark, data_dir, "stored_accounts"))


def balance_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.balance_box_stats(read_stored_table(spark, data_dir, "stored_accounts"))


def balance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.balance_quantiles_approx(read_stored_table(spark, data_dir, "stored_accounts"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_histogram(read_stored_table(spark, data_dir, "stored_transactions"))


def daily_transaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_transaction_trend(read_stored_table(spark, data_dir, "stored_transactions"))


def auth_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.auth_method_counts(read_stored_table(spark, data_dir, "stored_auth_logs"))


def auth_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.auth_success_rate(read_stored_table(spark, data_dir, "stored_auth_logs"))


def ordered_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = reports.auth_method_counts(read_stored_table(spark, data_dir, "stored_auth_logs"))
    return reports.ordered_value_counts(counts, "auth_method", "n_logins")


def customer_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_alert_summary(read_stored_table(spark, data_dir, "stored_alerts"))


def alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by_day(read_stored_table(spark, data_dir, "stored_alerts"))


def stored_daily_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stored_daily_limit_breaches(read_stored_table(spark, data_dir, "stored_transactions"),
                                               read_stored_table(spark, data_dir, "stored_accounts"))


def all_reports(store: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every report of the monitoring page over one store snapshot."""
    method_counts = reports.auth_method_counts(store["auth_logs"])
    return {
        "table_counts": reports.table_counts(store, STORED_NAMES),
        "devices_per_customer": reports.devices_per_customer(store["devices"]),
        "device_verification_counts": reports.device_verification_counts(store["devices"]),
        "account_type_counts": reports.account_type_counts(store["accounts"]),
        "balance_box_stats": reports.balance_box_stats(store["accounts"]),
        "amount_histogram": reports.amount_histogram(store["transactions"]),
        "daily_transaction_trend": reports.daily_totals(store["transactions"]),
        "auth_method_counts": reports.ordered_value_counts(method_counts, "auth_method", "n_logins"),
        "auth_success_rate": reports.auth_success_rate(store["auth_logs"]),
        "customer_alert_summary": reports.customer_alert_summary(store["alerts"]),
        "alerts_by_day": reports.alerts_by_day(store["alerts"]),
    }


def refresh_dashboard(spark: SparkSession, store: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Recompute every report over `store` and save each result table under `out_dir`/<report>.

    Returns one row per report with its row count, read back from what was written.
    """
    names = []
    for name, df in all_reports(store).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        names.append(name)
    parts = [spark.read.parquet(f"{out_dir}/{n}").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("report"), "n_rows", F.lit(f"{out_dir}/{n}").alias("path")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_dashboard(spark, read_store(spark, data_dir), work_dir(spark, "dashboard"))


# Reports whose rows the summary lists, each with the column that names an item and the one that counts it.
SUMMARY_COLUMNS = {
    "table_counts": ("table_name", "n_rows"),
    "account_type_counts": ("account_type", "n_accounts"),
    "device_verification_counts": ("status", "n_devices"),
    "auth_method_counts": ("auth_method", "n_logins"),
    "devices_per_customer": ("n_devices", "n_customers"),
    "daily_transaction_trend": ("txn_date", "n_transactions"),
}


def report_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The saved counting reports in one table: report, item, n, and the amount for the daily trend."""
    parts = []
    for name, (item, n) in SUMMARY_COLUMNS.items():
        saved = spark.read.parquet(f"{out_dir}/{name}")
        total = F.col("total_amount") if "total_amount" in saved.columns else F.lit(None)
        parts.append(saved.select(F.lit(name).alias("report"), F.col(item).cast("string").alias("item"), F.col(n).alias("n"),
                                  total.cast("decimal(25,2)").alias("total")))
    return reduce(DataFrame.unionByName, parts)


def reports_after_load(spark: SparkSession, data_dir: str, store: Store | None = None, out_dir: str | None = None) -> DataFrame:
    """Load every batch that is not in the store yet, then save every report over the grown store.

    Returns the counting reports as one table. Running it again loads nothing and gives the same reports.
    """
    store = store or Store(spark, work_dir(spark, "store"), base_dir=data_dir)
    run_batches(spark, data_dir, store)
    out_dir = out_dir or work_dir(spark, "dashboard")
    refresh_dashboard(spark, store.snapshot(), out_dir)
    return report_summary(spark, out_dir)
