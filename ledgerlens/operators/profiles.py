"""Customers ranked for review by their alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import prefix_sum, range_chunks
from ledgerlens.operators.risk import DAILY_LIMIT, HIGH_VALUE, UNVERIFIED_DEVICE
from ledgerlens.sources.workspace import Workspace

MONEY = "decimal(25,2)"


def risk_profiles(customers: DataFrame, accounts: DataFrame, transactions: DataFrame, alerts: DataFrame, workspace: Workspace) -> DataFrame:
    """Per customer: transactions and their amount, alerts by type, the amount of alerted transactions, and the rank for review.

    The rank is 1 plus the number of customers with more alerts, or as many and a greater alerted amount. Equal customers are
    counted together first and the counts are added up by chunks, so no task sees all customers.
    """
    owners = accounts.filter("customer_id IS NOT NULL").select(F.col("account_id").alias("from_account_id"), "customer_id")
    by_account = transactions.groupBy("from_account_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    volume = (by_account.join(owners, "from_account_id").groupBy("customer_id")
              .agg(F.sum("n").alias("n_transactions"), F.sum("amount").cast(MONEY).alias("total_amount")))
    types = {"n_high_value": HIGH_VALUE, "n_unverified_device": UNVERIFIED_DEVICE, "n_daily_limit": DAILY_LIMIT}
    raised = alerts.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("n_alerts"), *(F.count_if(F.col("alert_type") == t).alias(name) for name, t in types.items()))
    named = alerts.select("customer_id", "transaction_id").dropna().distinct()
    alerted = (transactions.select("transaction_id", "from_account_id", "amount").join(named, "transaction_id")
               .join(owners, ["from_account_id", "customer_id"], "left_semi")
               .groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("alerted_amount")))
    rows = customers.select("customer_id")
    for part in (volume, raised, alerted):
        rows = rows.join(part, "customer_id", "left")
    rows = rows.fillna(0, ["n_transactions", "n_alerts", *types]).withColumns(
        {c: F.coalesce(c, F.lit(0).cast(MONEY)) for c in ("total_amount", "alerted_amount")})
    rows = workspace.stash(rows, "profiles")
    equal = rows.groupBy("n_alerts", "alerted_amount").agg(F.count("*").alias("n"))
    equal = equal.select("n", F.col("n_alerts").alias("a"), F.col("alerted_amount").alias("s"), (-F.col("n_alerts")).alias("more"),
                         (-F.col("alerted_amount")).alias("greater"))
    # customers with equally many alerts are ranked among themselves, then after all with more alerts
    within = prefix_sum(equal, ["more"], ["greater"], F.col("n"), "before", inclusive=False, chunk=range_chunks(equal, "greater"))
    levels = equal.groupBy("more").agg(F.sum("n").alias("size"))
    levels = prefix_sum(levels, [], ["more"], F.col("size"), "above", inclusive=False, chunk=range_chunks(levels, "more")).drop("size")
    ranked = within.join(levels, "more").withColumn("ahead", F.col("before") + F.col("above"))
    rate = F.when(F.col("n_transactions") > 0, F.col("n_alerts") / F.col("n_transactions"))
    return (rows.join(ranked, (F.col("n_alerts") == F.col("a")) & (F.col("alerted_amount") == F.col("s")))
            .select("customer_id", "n_transactions", "total_amount", "n_alerts", *types, "alerted_amount", rate.alias("alert_rate"),
                    (F.col("ahead") + 1).cast("long").alias("review_rank")))
