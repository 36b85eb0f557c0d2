"""Which customers use the same devices, and the groups they form through them.

A login uses its device whatever its status, and a transaction uses its device on behalf of its source account's owner.
Uses are counted per device and customer before anything else, so a branch terminal with very many uses is a few rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.sources.workspace import Workspace

# A device with more customers than this is shared by the public and tells nothing about them.
MAX_LINKED = 20


def device_uses(logins: list[DataFrame], transactions: list[DataFrame], accounts: DataFrame) -> DataFrame:
    """Per device and customer: n_logins, n_transactions, first_used and last_used."""
    by_login = reduce(DataFrame.unionByName, [df.select("device_id", "customer_id", "ts") for df in logins])
    owners = accounts.select(F.col("account_id").alias("from_account_id"), "customer_id").filter("customer_id IS NOT NULL")
    # summed up by account first: an account with a great many transactions meets its owner as one row a device
    by_account = (reduce(DataFrame.unionByName, [df.select("device_id", "from_account_id", "ts") for df in transactions])
                  .filter("device_id IS NOT NULL").groupBy("device_id", "from_account_id")
                  .agg(F.count("*").alias("n_transactions"), F.min("ts").alias("first_used"), F.max("ts").alias("last_used")))
    by_login = (by_login.filter("device_id IS NOT NULL AND customer_id IS NOT NULL").groupBy("device_id", "customer_id")
                .agg(F.count("*").alias("n_logins"), F.min("ts").alias("first_used"), F.max("ts").alias("last_used")))
    both = by_account.join(owners, "from_account_id").drop("from_account_id").unionByName(by_login, allowMissingColumns=True)
    return both.groupBy("device_id", "customer_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_logins", "n_transactions")),
        F.min("first_used").alias("first_used"), F.max("last_used").alias("last_used"))


def shared_devices(uses: DataFrame, devices: DataFrame) -> DataFrame:
    """The uses of devices that at least two customers use, with n_customers and whether the customer owns the device."""
    shared = uses.groupBy("device_id").agg(F.count("*").alias("n_customers")).filter("n_customers > 1")
    owners = devices.select("device_id", F.col("customer_id").alias("owner"))
    return uses.join(shared, "device_id").join(owners, "device_id", "left").select(
        "device_id", "customer_id", "n_customers", "n_logins", "n_transactions",
        F.coalesce(F.col("owner") == F.col("customer_id"), F.lit(False)).alias("is_owner"), "first_used", "last_used")


def customer_groups(uses: DataFrame, alerts: DataFrame, workspace: Workspace, max_linked: int = MAX_LINKED) -> DataFrame:
    """Customers linked to others through devices: group_id (the group's smallest customer), group_size and the number of
    alerts that name any of the group.

    Each customer of a device is linked to the device's smallest one, which connects the same customers as all pairs would.
    """
    devices = uses.groupBy("device_id").agg(F.count("*").alias("n"), F.min("customer_id").alias("b")).filter(F.col("n").between(2, max_linked))
    links = uses.select("device_id", F.col("customer_id").alias("a")).join(devices, "device_id").filter("a <> b")
    found = connected_components(links.select("a", "b"), workspace)
    members = found.select(F.col("node").alias("customer_id"), F.col("root").alias("group_id"))
    members = workspace.stash(members.union(found.select("root", "root").distinct()), "members")
    named = alerts.groupBy("customer_id").agg(F.count("*").alias("n_alerts"))
    groups = (members.join(named, "customer_id", "left").groupBy("group_id")
              .agg(F.count("*").alias("group_size"), F.coalesce(F.sum("n_alerts"), F.lit(0)).cast("long").alias("group_alerts")))
    return members.join(groups, "group_id").select("customer_id", "group_id", "group_size", "group_alerts")
