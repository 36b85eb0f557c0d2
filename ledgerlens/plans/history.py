"""Jobs over the stored and archived history: shared devices, linked customers, a second audit and risk profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import links, profiles, reaudit
from ledgerlens.operators.risk import DEFAULT_RULES, RiskRules
from ledgerlens.schemas import AUTH_LOGS, TRANSACTIONS
from ledgerlens.sources.tables import read_stored_table
from ledgerlens.sources.workspace import Workspace


def _uses(spark: SparkSession, data_dir: str) -> DataFrame:
    def both(spec) -> list[DataFrame]:
        return [read_stored_table(spark, data_dir, spec.stored), spark.read.schema(spec.schema).parquet(f"{data_dir}/archived_{spec.name}.parquet")]

    return links.device_uses(both(AUTH_LOGS), both(TRANSACTIONS), read_stored_table(spark, data_dir, "accounts"))


def device_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that more than one customer used, with every customer's uses."""
    return links.shared_devices(_uses(spark, data_dir), read_stored_table(spark, data_dir, "devices"))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers connected through shared devices, with their alerts."""
    workspace = Workspace(spark, purpose="groups")
    return links.customer_groups(workspace.stash(_uses(spark, data_dir), "uses"), read_stored_table(spark, data_dir, "alerts"), workspace)


def reaudit_history(spark: SparkSession, data_dir: str, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Alerts that the documented rules raise on the stored history, against those in the store."""
    transactions, accounts, devices, logins, alerts = (
        read_stored_table(spark, data_dir, t) for t in ("transactions", "accounts", "devices", "auth_logs", "alerts"))
    return reaudit.compare_alerts(reaudit.audited_history(transactions, accounts, devices, logins, rules), alerts)


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's alerts against transactions, ranked for review."""
    tables = (read_stored_table(spark, data_dir, t) for t in ("customers", "accounts", "transactions", "alerts"))
    return profiles.risk_profiles(*tables, Workspace(spark, purpose="profiles"))
