"""Audit jobs: enrich every landing batch's transactions and apply the three risk rules.

Each batch is audited on its own over its landing rows as given, with the stored devices and stored
transactions as history. All batches are audited by one plan, keyed by batch_id throughout.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import iso_text, parse_iso, txn_date
from ledgerlens.operators import risk
from ledgerlens.plans.common import DEFAULT_AS_OF
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_landing, read_landing_table, read_stored_table

log = logging.getLogger(__name__)


def _enriched(spark: SparkSession, data_dir: str, rules: risk.RiskRules = risk.DEFAULT_RULES) -> DataFrame:
    batch = read_landing(spark, data_dir)
    return risk.enrich(batch["transactions"], batch["accounts"], batch["devices"], batch["auth_logs"],
                       read_stored_table(spark, data_dir, "stored_devices"),
                       read_stored_table(spark, data_dir, "stored_transactions"), rules)


def successful_auths(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.successful_auths(read_landing_table(spark, data_dir, "auth_logs"))


def last_auth_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.last_auth_method(read_landing_table(spark, data_dir, "auth_logs"))


def last_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner of each account per batch, the last row for an account winning."""
    return risk.last_value_per_key(read_landing_table(spark, data_dir, "accounts"), "account_id", "customer_id")


def txn_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = read_landing(spark, data_dir)
    return risk.txn_owner(batch["transactions"], batch["accounts"]).select("batch_id", "row_no", "customer_id")


def txn_auth_method(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = read_landing(spark, data_dir)
    owned = risk.txn_owner(batch["transactions"], batch["accounts"])
    return risk.with_auth_method(owned, batch["auth_logs"]).select("batch_id", "row_no", "auth_method")


def txn_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = read_landing(spark, data_dir)
    owned = risk.txn_owner(batch["transactions"], batch["accounts"])
    return risk.with_device_status(owned, batch["devices"], read_stored_table(spark, data_dir, "stored_devices")
                                   ).select("batch_id", "row_no", "is_verified")


def txn_stored_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = read_landing(spark, data_dir)
    owned = risk.txn_owner(batch["transactions"], batch["accounts"])
    return risk.with_stored_daily_total(owned, read_stored_table(spark, data_dir, "stored_transactions")
                                        ).select("batch_id", "row_no", "stored_total")


def account_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.account_daily_totals(read_stored_table(spark, data_dir, "stored_transactions"))


def strong_auth_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = read_landing(spark, data_dir)
    owned = risk.with_auth_method(risk.txn_owner(batch["transactions"], batch["accounts"]), batch["auth_logs"])
    return risk.with_strong_seen(owned).select("batch_id", "row_no", "customer_id", "strong")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select(
        "batch_id", "row_no", "transaction_id", "customer_id", "device_id", "amount", "ts", "auth_method",
        "is_verified", "stored_total", "strong")


def risk_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.high_value_alerts(_enriched(spark, data_dir))


def risk_unverified_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.unverified_device_alerts(_enriched(spark, data_dir))


def risk_running_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.running_limit_alerts(_enriched(spark, data_dir))


def risk_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.daily_limit_alerts(_enriched(spark, data_dir),
                                   read_stored_table(spark, data_dir, "stored_transactions"),
                                   read_stored_table(spark, data_dir, "stored_accounts"))


def risk_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    return risk.risk_alerts(_enriched(spark, data_dir), as_of)


def assign_alert_ids(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    alerts = risk.risk_alerts(_enriched(spark, data_dir), as_of)
    return risk.assign_alert_ids(alerts, read_stored_table(spark, data_dir, "stored_alerts")).select(
        "batch_id", "row_no", "alert_type", "alert_id")


def risk_violation_count(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    alerts = risk.risk_alerts(_enriched(spark, data_dir), as_of)
    return risk.violation_counts(alerts, read_landing_table(spark, data_dir, "transactions"))


def audit_batches(spark: SparkSession, data_dir: str, out_dir: str,
                  as_of: dt.datetime | str = DEFAULT_AS_OF, rules: risk.RiskRules = risk.DEFAULT_RULES) -> int:
    """Audit every landing batch of `data_dir`, write the alerts to `out_dir` partitioned by batch_id
    and return the number of alerts raised."""
    alerts = risk.risk_alerts(_enriched(spark, data_dir, rules), as_of, rules)
    (alerts.select("batch_id", "row_no", "alert_type", "customer_id", "transaction_id", "alert_level",
                   "description", "created_at", "alert_seq")
     .write.mode("errorifexists").partitionBy("batch_id").parquet(out_dir))
    n = spark.read.parquet(out_dir).count()
    log.info("audit raised %d alerts", n)
    return n


def audit_batch(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Audit all batches, write the alerts per batch and return them as written."""
    out_dir = work_dir(spark, "alerts")
    audit_batches(spark, data_dir, out_dir, as_of)
    return spark.read.parquet(out_dir).select(
        "batch_id", "row_no", "alert_type", "customer_id", "transaction_id", "alert_level", "description",
        "created_at")


def alert_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = read_landing_table(spark, data_dir, "transactions").filter(F.col("amount").isNotNull())
    return txns.select("batch_id", "row_no", risk.high_value_text(F.col("amount")).alias("description"))


def txn_date_of(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = read_landing_table(spark, data_dir, "transactions")
    return txns.select("batch_id", "row_no", txn_date("ts").alias("txn_date"))


def iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = read_landing_table(spark, data_dir, "transactions")
    text = txns.select("batch_id", "row_no", iso_text("ts").alias("ts_text"))
    return text.withColumn("ts_back", parse_iso("ts_text"))

