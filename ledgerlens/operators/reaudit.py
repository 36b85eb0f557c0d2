"""The stored history audited again by the documented rules, and compared with the alerts raised at the time.

Unlike the daily audit, which takes the last login of a batch, a transaction here counts with the login method in force when it
was made: that of its owner's latest successful login on its device at or before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_missing_id, txn_date
from ledgerlens.operators.ordering import prefix_sum
from ledgerlens.operators.risk import DAILY_LIMIT, DEFAULT_RULES, HIGH_VALUE, UNVERIFIED_DEVICE, RiskRules


def latest_before(rows: DataFrame, facts: DataFrame, keys: list[str], time: str, tie: str, value: str, row_id: str) -> DataFrame:
    """`row_id` of each row with the `value` of the latest fact with the same keys at or before it, null if there is none.

    Among facts of one time the greatest `tie` counts. Time is cut into hours: a window spans the rows and facts of one key and
    hour only, and what was in force before the hour comes from the last fact of each earlier one.
    """
    hour = F.date_trunc("hour", time).alias("__hour")
    known = facts.select(*keys, hour, time, F.col(tie).alias("__tie"), F.col(value).alias("__value"), F.lit(None).cast("long").alias("__row"))
    asked = rows.select(*keys, hour, time, F.lit(None).cast("long").alias("__tie"), F.lit(None).cast("string").alias("__value"),
                        F.col(row_id).alias("__row"))
    # only facts whose keys are asked for matter
    events = known.join(asked.select(*keys), keys, "left_semi").unionByName(asked)
    last = F.max_by("__value", F.when(F.col("__row").isNull(), F.struct(time, "__tie")))
    before = Window.partitionBy(*keys).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*keys, "__hour").agg(last.alias("__last")).select(
        *keys, "__hour", F.last("__last", ignorenulls=True).over(before).alias("__carried"))
    order = [F.col(time), F.col("__row").isNotNull(), F.col("__tie")]
    within = Window.partitionBy(*keys, "__hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("__found", F.last("__value", ignorenulls=True).over(within)).filter("__row IS NOT NULL")
    return found.join(hours, [*keys, "__hour"]).select(F.col("__row").alias(row_id), F.coalesce("__found", "__carried").alias(value))


def audited_history(transactions: DataFrame, accounts: DataFrame, devices: DataFrame, logins: DataFrame,
                    rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """transaction_id and alert_type of every alert that the documented rules raise on the history."""
    owners = accounts.filter(~is_missing_id("customer_id")).select(F.col("account_id").alias("from_account_id"), "customer_id")
    flags = devices.select("device_id", "is_verified")
    owned = (transactions.select("transaction_id", "from_account_id", "device_id", "amount", "ts").join(owners, "from_account_id")
             .join(flags, "device_id", "left").withColumn("amount", F.coalesce("amount", F.lit(0).cast("decimal(15,2)"))))
    counting = logins.filter("auth_status = 'SUCCESS' AND auth_method <> '' AND ts IS NOT NULL")
    methods = latest_before(owned.filter("ts IS NOT NULL AND device_id IS NOT NULL"), counting, ["customer_id", "device_id"], "ts",
                            "auth_id", "auth_method", "transaction_id")
    rows = owned.join(methods, "transaction_id", "left").withColumn("auth_method", F.coalesce("auth_method", F.lit(rules.default_method)))
    high = (F.col("amount") > rules.high_value_limit) & ~rules.method_in(F.col("auth_method"), rules.high_value_strong)
    single = rows.select("transaction_id", F.explode(F.array_compact(F.array(
        F.when(high, F.lit(HIGH_VALUE)), F.when(~F.coalesce("is_verified", F.lit(False)), F.lit(UNVERIFIED_DEVICE))))).alias("alert_type"))
    dated = rows.filter("ts IS NOT NULL").withColumn("txn_date", txn_date("ts"))
    place = F.struct("ts", "transaction_id")
    strong = (dated.filter(rules.method_in(F.col("auth_method"), rules.limit_strong)).groupBy("customer_id", "txn_date")
              .agg(F.min(place).alias("first_strong")))
    minute = (F.hour("ts") * 60 + F.minute("ts")).cast("long")
    running = prefix_sum(dated, ["customer_id", "txn_date"], ["ts", "transaction_id"], F.col("amount"), "total", chunk=minute)
    limited = (running.join(strong, ["customer_id", "txn_date"], "left")
               .filter((F.col("total") > rules.daily_limit) & (F.col("first_strong").isNull() | (place < F.col("first_strong")))))
    return single.unionByName(limited.select("transaction_id", F.lit(DAILY_LIMIT).alias("alert_type")))


def compare_alerts(found: DataFrame, stored: DataFrame) -> DataFrame:
    """Per transaction and alert type: confirmed (raised then and now), missed (only now) or unfounded (only then)."""
    now = found.withColumn("now", F.lit(True))
    then = stored.filter("transaction_id IS NOT NULL").select("transaction_id", "alert_type").distinct().withColumn("then", F.lit(True))
    status = F.when(F.col("now") & F.col("then"), "confirmed").when(F.col("now"), "missed").otherwise("unfounded")
    return now.join(then, ["transaction_id", "alert_type"], "full").select("transaction_id", "alert_type", status.alias("status"))
