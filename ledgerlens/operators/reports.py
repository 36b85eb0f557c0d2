"""Reports of the monitoring page, computed over the stored tables.

Each report is a pruned scan and a partial-plus-final aggregate, so only small result tables leave the
cluster. Null keys are left out of the value counts. Exact quartiles are taken from ranks (counts per
value, turned into running counts by chunks), never by holding a group's values in one task.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import txn_date
from ledgerlens.operators.ordering import position, prefix_sum, range_chunks
from ledgerlens.operators.risk import DAILY_LIMIT, HIGH_VALUE, UNVERIFIED_DEVICE

DAILY_LIMIT_AMOUNT = Decimal("20000000")
# Gauge bands of the login success rate (percent) and its target.
LOW_BAND_BELOW = 50.0
MEDIUM_BAND_BELOW = 80.0
SUCCESS_TARGET = 90.0
HISTOGRAM_BINS = 30


def table_counts(store: dict[str, DataFrame], names: list[tuple[str, str]]) -> DataFrame:
    """Row counts of stored tables: `names` pairs a display name with a store key."""
    parts = [store[key].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(label).alias("table_name"), "n_rows")
             for label, key in names]
    return reduce(DataFrame.unionByName, parts)


def devices_per_customer(devices: DataFrame) -> DataFrame:
    per_customer = devices.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_devices"))
    return (per_customer.groupBy("n_devices").agg(F.count(F.lit(1)).alias("n_customers"))
            .orderBy("n_devices"))


def _with_share(counts: DataFrame, n_col: str) -> DataFrame:
    total = counts.select(F.sum(n_col)).scalar()
    return counts.withColumn("share", F.col(n_col) / total)


def device_verification_counts(devices: DataFrame) -> DataFrame:
    status = F.when(F.col("is_verified"), F.lit("Verified")).otherwise(F.lit("Not Verified"))
    counts = (devices.filter(F.col("is_verified").isNotNull()).groupBy(status.alias("status"))
              .agg(F.count(F.lit(1)).alias("n_devices")))
    return _with_share(counts, "n_devices")


def account_type_counts(accounts: DataFrame) -> DataFrame:
    counts = (accounts.filter(F.col("account_type").isNotNull()).groupBy("account_type")
              .agg(F.count(F.lit(1)).alias("n_accounts")))
    return _with_share(counts, "n_accounts")


def exact_quantiles(values: DataFrame, key: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Per key, linearly interpolated quantiles of `value` (at 0-based position (n-1)p of the sorted
    values), one double column per name in `probs`, plus n.

    Values are counted per (key, value) first, so repeated values cost nothing; running counts come
    from `prefix_sum`, and each wanted rank is matched to the value whose rank range holds it.
    """
    counted = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("__c"))
    ranked = prefix_sum(counted, [key], [value], F.col("__c"), "__upto", inclusive=True,
                        chunk=range_chunks(counted, value))
    sizes = counted.groupBy(key).agg(F.sum("__c").alias("n"))
    wanted = []
    for name, p in probs.items():
        pos = (F.col("n") - F.lit(1)) * F.lit(p)
        wanted.append(F.struct(F.lit(name).alias("q"), F.floor(pos).cast("long").alias("lo"),
                               F.ceil(pos).cast("long").alias("hi"),
                               (pos - F.floor(pos)).alias("frac")))
    targets = sizes.select(key, "n", F.inline(F.array(*wanted)))
    ends = targets.select(key, "q", "frac", F.inline(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("rank")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("rank")))))
    # A rank r (0-based) belongs to the value with upto - c <= r < upto.
    matched = ends.join(ranked, on=key, how="inner").filter(
        (F.col("rank") >= F.col("__upto") - F.col("__c")) & (F.col("rank") < F.col("__upto")))
    picked = matched.groupBy(key, "q", "frac").agg(
        F.max(F.when(F.col("end") == "lo", F.col(value))).cast("double").alias("__lo_v"),
        F.max(F.when(F.col("end") == "hi", F.col(value))).cast("double").alias("__hi_v"))
    interpolated = picked.select(key, "q", (F.col("__lo_v") + (F.col("__hi_v") - F.col("__lo_v")) * F.col("frac"))
                                 .alias("v"))
    wide = interpolated.groupBy(key).agg(*[F.max(F.when(F.col("q") == name, F.col("v"))).alias(name)
                                           for name in probs])
    return sizes.join(wide, on=key, how="inner")


def balance_box_stats(accounts: DataFrame) -> DataFrame:
    """Per account type: n, min, quartiles, max, whiskers at the furthest values within 1.5 IQR of the
    quartiles, and the number of balances outside them."""
    values = accounts.filter(F.col("account_type").isNotNull() & F.col("balance").isNotNull()).select(
        "account_type", "balance")
    quart = exact_quantiles(values, "account_type", "balance", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = quart.select("account_type", "n", "q1", "median", "q3",
                          (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("__lf"),
                          (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("__uf"))
    bal = F.col("balance").cast("double")
    spread = values.join(fences, on="account_type", how="inner").groupBy("account_type").agg(
        F.min(bal).alias("min"), F.max(bal).alias("max"),
        F.min(F.when(bal >= F.col("__lf"), bal)).alias("lower_whisker"),
        F.max(F.when(bal <= F.col("__uf"), bal)).alias("upper_whisker"),
        F.count_if((bal < F.col("__lf")) | (bal > F.col("__uf"))).alias("n_outliers"))
    return fences.join(spread, on="account_type", how="inner").select(
        "account_type", "n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "n_outliers")


def balance_quantiles_approx(accounts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per account type; each is one of the type's balances with a rank error of
    at most n / accuracy. Runs in one aggregation with bounded memory per group."""
    values = accounts.filter(F.col("account_type").isNotNull() & F.col("balance").isNotNull())
    q = F.percentile_approx("balance", [0.25, 0.5, 0.75], accuracy)
    out = values.groupBy("account_type").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    money = T.DecimalType(15, 2)
    return out.select("account_type", "n", F.col("__q")[0].cast(money).alias("q1"),
                      F.col("__q")[1].cast(money).alias("median"), F.col("__q")[2].cast(money).alias("q3"))


def amount_histogram(transactions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Amounts in `bins` equal-width bins from the least to the greatest amount; the greatest falls in
    the last bin. Bin numbers are computed in integer cents, so they are exact."""
    amounts = transactions.filter(F.col("amount").isNotNull()).select(
        (F.col("amount") * F.lit(100)).cast("long").alias("__cents"), "amount")
    lo = amounts.select(F.min("__cents")).scalar()
    hi = amounts.select(F.max("__cents")).scalar()
    span = hi - lo
    numerator = F.lit(bins).cast("long") * (F.col("__cents") - lo)
    bin_no = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins).cast("long"), F.expr("__num div __span") + F.lit(1))).cast("int")
    counts = (amounts.withColumn("__num", numerator).withColumn("__span", span)
              .groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    spark = transactions.sparkSession
    lo_units = lo.cast("double") / F.lit(100.0)
    width = (hi - lo).cast("double") / F.lit(100.0) / F.lit(float(bins))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .withColumn("bin_lo", lo_units + (F.col("bin") - F.lit(1)) * width)
            .withColumn("bin_hi", lo_units + F.col("bin") * width)
            .filter(F.col("bin_lo").isNotNull()))
    return (grid.join(F.broadcast(counts), on="bin", how="left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0).cast("long")).alias("n")))


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Per calendar date of ts: non-null amounts and their exact total (0 when all are null)."""
    return (transactions.filter(F.col("ts").isNotNull())
            .groupBy(txn_date("ts").alias("txn_date"))
            .agg(F.count("amount").alias("n_transactions"),
                 F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(25,2)")).cast("decimal(25,2)")
                 .alias("total_amount")))


def daily_transaction_trend(transactions: DataFrame) -> DataFrame:
    return daily_totals(transactions).orderBy("txn_date")


def auth_method_counts(auth_logs: DataFrame) -> DataFrame:
    return (auth_logs.filter(F.col("auth_method").isNotNull()).groupBy("auth_method")
            .agg(F.count(F.lit(1)).alias("n_logins")))


def rate_band(rate: Column) -> Column:
    return (F.when(rate < F.lit(LOW_BAND_BELOW), F.lit("low"))
            .when(rate < F.lit(MEDIUM_BAND_BELOW), F.lit("medium")).otherwise(F.lit("high")))


def success_rate_columns(n_logins: Column, n_success: Column) -> list[Column]:
    rate = F.coalesce(F.try_divide(F.lit(100.0) * n_success, n_logins), F.lit(0.0))
    return [rate.alias("rate"), rate_band(rate).alias("band"), (rate >= F.lit(SUCCESS_TARGET)).alias("meets_target")]


def auth_success_rate(auth_logs: DataFrame) -> DataFrame:
    counts = auth_logs.agg(F.count(F.lit(1)).alias("n_logins"),
                           F.count_if(F.col("auth_status") == F.lit("SUCCESS")).alias("n_success"))
    return counts.select("n_logins", "n_success", *success_rate_columns(F.col("n_logins"), F.col("n_success")))


def ordered_value_counts(counts: DataFrame, key: str, n_col: str, descending: bool = True) -> DataFrame:
    """Add position: 1 for the largest count (or smallest key when ascending), ties by key ascending."""
    if descending:
        ordered = counts.withColumn("__neg", -F.col(n_col))
        out = position(ordered, [], ["__neg", key], "position", chunk=range_chunks(ordered, "__neg"))
        return out.drop("__neg")
    return position(counts, [], [key], "position", chunk=F.lit(0))


def customer_alert_summary(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_if(F.col("alert_type") == F.lit(HIGH_VALUE)).alias("n_high_value"),
        F.count_if(F.col("alert_type") == F.lit(UNVERIFIED_DEVICE)).alias("n_unverified_device"),
        F.count_if(F.col("alert_type") == F.lit(DAILY_LIMIT)).alias("n_daily_limit"),
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))


def alerts_by_day(alerts: DataFrame) -> DataFrame:
    return (alerts.filter(F.col("created_at").isNotNull())
            .groupBy(txn_date("created_at").alias("alert_date"), "alert_type")
            .agg(F.count(F.lit(1)).alias("n_alerts"),
                 F.count_if(F.col("alert_level") == F.lit("HIGH")).alias("n_high_level")))


def stored_daily_limit_breaches(transactions: DataFrame, accounts: DataFrame,
                                limit: Decimal = DAILY_LIMIT_AMOUNT) -> DataFrame:
    """Customer days whose stored total sent exceeds the daily limit (owner from the stored accounts)."""
    owners = accounts.filter(F.col("account_id").isNotNull()).select(
        F.col("account_id").alias("from_account_id"), "customer_id")
    owned = (transactions.filter(F.col("ts").isNotNull()).join(owners, on="from_account_id", how="inner")
             .filter(F.col("customer_id").isNotNull()))
    per_day = owned.groupBy("customer_id", txn_date("ts").alias("txn_date")).agg(
        F.sum("amount").cast("decimal(25,2)").alias("total_amount"), F.count(F.lit(1)).alias("n_transactions"))
    return per_day.filter(F.col("total_amount") > F.lit(limit))
