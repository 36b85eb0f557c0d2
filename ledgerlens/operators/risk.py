"""Risk monitoring of a batch's transactions.

Every transaction whose source account has an owner in the same batch is enriched with the inputs of
three rules and audited:

1. HIGH_VALUE_NO_STRONG_AUTH: amount above 10,000,000 without a biometric login.
2. UNVERIFIED_DEVICE: a device that neither the batch nor the store marks verified.
3. DAILY_LIMIT_NO_STRONG_AUTH: a running total per customer above 20,000,000 without a strong login.
   `running_limit_alerts` follows the recurrence the monitor has always computed (a per-customer
   total that never resets, adding an amount twice when it raises no alert); `daily_limit_alerts`
   is the documented calendar-day rule.

Row order within a batch (row_no) decides which login counts and how totals run, exactly as the rows
arrived. All lookups are equi-joins; skewed keys are left to adaptive execution, which splits skewed
join partitions and broadcasts only sides it has measured to be small.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_missing_id, txn_date, whole_units
from ledgerlens.operators.ordering import DEFAULT_CHUNK_ROWS, fixed_chunks, prefix_sum
from ledgerlens.sources.workspace import Workspace, workspace_for

HIGH_VALUE = "HIGH_VALUE_NO_STRONG_AUTH"
UNVERIFIED_DEVICE = "UNVERIFIED_DEVICE"
DAILY_LIMIT = "DAILY_LIMIT_NO_STRONG_AUTH"
# Alert types in the order a transaction raises them.
RULE_ORDER = (HIGH_VALUE, UNVERIFIED_DEVICE, DAILY_LIMIT)


@dataclass(frozen=True)
class RiskRules:
    """Thresholds and method lists of the three rules. Limits are strict and in VND whatever the currency."""

    high_value_limit: Decimal = Decimal("10000000")
    daily_limit: Decimal = Decimal("20000000")
    # Methods that excuse rule 1, and methods that count as strong for rule 3, matched exactly.
    high_value_strong: tuple[str, ...] = ("BIOMETRIC",)
    limit_strong: tuple[str, ...] = ("BIOMETRIC", "OTP")
    default_method: str = "PASSWORD"
    # Match methods ignoring case and surrounding spaces ('Biometric' then counts as 'BIOMETRIC').
    ignore_case: bool = False

    def method_in(self, method: Column, methods: tuple[str, ...]) -> Column:
        if self.ignore_case:
            return F.upper(F.trim(method)).isin([m.upper() for m in methods])
        return method.isin(list(methods))


DEFAULT_RULES = RiskRules()

# Column of a stored row that grew during a run of several batches: the batch that wrote it. Such a
# row is history only for later batches.
VISIBLE_AFTER = "visible_after"

ENRICHED_COLUMNS = ["batch_id", "row_no", "transaction_id", "customer_id", "from_account_id", "device_id",
                    "amount", "ts", "auth_method", "is_verified", "stored_total", "strong"]

ALERT_COLUMNS = ["batch_id", "row_no", "customer_id", "transaction_id", "alert_type", "alert_level",
                 "description"]


# Logins and lookups

def successful_auths(auth_logs: DataFrame) -> DataFrame:
    """Logins that count for the audit: status exactly SUCCESS, with a customer, a device and a method."""
    return auth_logs.filter(
        (F.col("auth_status") == F.lit("SUCCESS"))
        & ~is_missing_id("customer_id")
        & ~is_missing_id("device_id")
        & F.col("auth_method").isNotNull()
        & (F.col("auth_method") != F.lit(""))
    ).select("batch_id", "row_no", "customer_id", "device_id", "auth_method")


def last_auth_method(auth_logs: DataFrame) -> DataFrame:
    """Per batch, customer and device: the method of the last successful login in row order."""
    return (successful_auths(auth_logs)
            .groupBy("batch_id", "customer_id", "device_id")
            .agg(F.max_by("auth_method", "row_no").alias("auth_method")))


def last_value_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per batch and non-null key: `value` of the row with the largest row_no (which may be null)."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy("batch_id", key)
            .agg(F.max_by(value, "row_no").alias(value)))


def txn_owner(transactions: DataFrame, accounts: DataFrame, stored_accounts: DataFrame | None = None) -> DataFrame:
    """Transactions whose source account has an owner (not null, not 0) in the same batch's accounts or, if given,
    in the stored ones.

    Returns the transaction columns plus `customer_id`, the owner. Unowned transactions are absent.
    """
    owners = (last_value_per_key(accounts, "account_id", "customer_id")
              .filter(~is_missing_id("customer_id"))
              .withColumnRenamed("account_id", "from_account_id"))
    known = transactions.filter(F.col("from_account_id").isNotNull())
    if stored_accounts is None:
        return known.join(owners, on=["batch_id", "from_account_id"], how="inner")
    stored = stored_accounts.filter(~is_missing_id("customer_id")).join(
        transactions.select(F.col("from_account_id").alias("account_id")), on="account_id", how="left_semi")
    since = F.col(VISIBLE_AFTER) if VISIBLE_AFTER in stored.columns else F.lit(None).cast("int")
    stored = stored.select(F.col("account_id").alias("from_account_id"), F.col("customer_id").alias("__stored_owner"), since.alias("__since"))
    visible = F.col("__since").isNull() | (F.col("__since") < F.col("batch_id"))
    owner = F.coalesce("customer_id", F.when(visible, F.col("__stored_owner")))
    return (known.join(owners, on=["batch_id", "from_account_id"], how="left").join(stored, on="from_account_id", how="left")
            .withColumn("customer_id", owner).filter(F.col("customer_id").isNotNull()).drop("__stored_owner", "__since"))


def with_auth_method(owned: DataFrame, auth_logs: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Add the owner's last login method on the transaction's device, or the default method."""
    methods = last_auth_method(auth_logs).withColumnRenamed("auth_method", "__method")
    return (owned.join(methods, on=["batch_id", "customer_id", "device_id"], how="left")
            .withColumn("auth_method", F.coalesce("__method", F.lit(rules.default_method)))
            .drop("__method"))


def with_device_status(owned: DataFrame, devices: DataFrame, stored_devices: DataFrame) -> DataFrame:
    """Add is_verified: true when the batch's last row for the device or the stored device says so."""
    batch_flag = (last_value_per_key(devices, "device_id", "is_verified")
                  .withColumnRenamed("is_verified", "__batch_flag"))
    with_batch = owned.join(batch_flag, on=["batch_id", "device_id"], how="left")
    if VISIBLE_AFTER in stored_devices.columns:
        # History that grows batch by batch: a stored row counts for batches after the one that wrote it.
        versions = stored_devices.filter(F.col("device_id").isNotNull()).select(
            F.col("device_id").alias("__sd"), F.col("is_verified").alias("__stored_flag"), VISIBLE_AFTER)
        joined = with_batch.join(versions, (F.col("device_id") == F.col("__sd"))
                                 & (F.col(VISIBLE_AFTER) < F.col("batch_id")), "left").drop("__sd", VISIBLE_AFTER)
    else:
        stored_flag = (stored_devices.filter(F.col("device_id").isNotNull())
                       .groupBy("device_id").agg(F.bool_or("is_verified").alias("__stored_flag")))
        joined = with_batch.join(stored_flag, on="device_id", how="left")
    return (joined
            .withColumn("is_verified",
                        F.coalesce("__batch_flag", F.lit(False)) | F.coalesce("__stored_flag", F.lit(False)))
            .drop("__batch_flag", "__stored_flag"))


def account_daily_totals(stored_transactions: DataFrame) -> DataFrame:
    """Stored amount sent per source account and calendar date (0 when every amount is null)."""
    return (stored_transactions
            .filter(F.col("from_account_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("from_account_id", txn_date("ts").alias("txn_date"))
            .agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(25,2)")).alias("total_amount"),
                 F.count(F.lit(1)).alias("n_transactions")))


def with_stored_daily_total(owned: DataFrame, stored_transactions: DataFrame) -> DataFrame:
    """Add stored_total: stored amount already sent from the same account on the same date, else 0.

    Only the (account, date) pairs the batch needs are aggregated: the history is first reduced with a
    semi-join on those pairs, so the scan of a long history is filtered rather than grouped whole.
    """
    keyed = owned.withColumn("txn_date", txn_date("ts"))
    zero = F.lit(0).cast("decimal(25,2)")
    stored = (stored_transactions.filter(F.col("from_account_id").isNotNull() & F.col("ts").isNotNull())
              .withColumn("txn_date", txn_date("ts")))
    if VISIBLE_AFTER in stored_transactions.columns:
        # Per batch, the stored rows written before it: totals per writing batch, then summed over
        # the batches that precede each transaction's batch.
        wanted = keyed.filter(F.col("txn_date").isNotNull()).select("batch_id", "from_account_id",
                                                                    "txn_date").distinct()
        by_writer = (stored.join(wanted.select("from_account_id", "txn_date").distinct(),
                                 on=["from_account_id", "txn_date"], how="left_semi")
                     .groupBy("from_account_id", "txn_date", VISIBLE_AFTER).agg(F.sum("amount").alias("__part")))
        history = (wanted.join(by_writer, on=["from_account_id", "txn_date"], how="inner")
                   .filter(F.col(VISIBLE_AFTER) < F.col("batch_id"))
                   .groupBy("batch_id", "from_account_id", "txn_date").agg(F.sum("__part").alias("__stored")))
        on = ["batch_id", "from_account_id", "txn_date"]
    else:
        wanted = keyed.filter(F.col("txn_date").isNotNull()).select("from_account_id", "txn_date").distinct()
        history = (stored.select("from_account_id", "txn_date", "amount")
                   .join(wanted, on=["from_account_id", "txn_date"], how="left_semi")
                   .groupBy("from_account_id", "txn_date")
                   .agg(F.sum("amount").alias("__stored")))
        on = ["from_account_id", "txn_date"]
    return (keyed.join(history, on=on, how="left")
            .withColumn("stored_total", F.coalesce(F.col("__stored").cast("decimal(25,2)"), zero))
            .drop("__stored", "txn_date"))


def with_strong_seen(owned: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Add strong: true from the owner's first transaction with a strong method on, that one included.

    The first strong row per owner is a grouped minimum (partially aggregated before the shuffle), so
    a customer with very many transactions needs no window over all of them.
    """
    first = (owned.filter(rules.method_in(F.col("auth_method"), rules.limit_strong))
             .groupBy("batch_id", "customer_id").agg(F.min("row_no").alias("__first_strong")))
    return (owned.join(first, on=["batch_id", "customer_id"], how="left")
            .withColumn("strong", F.coalesce(F.col("row_no") >= F.col("__first_strong"), F.lit(False)))
            .drop("__first_strong"))


def enrich(transactions: DataFrame, accounts: DataFrame, devices: DataFrame, auth_logs: DataFrame,
           stored_devices: DataFrame, stored_transactions: DataFrame,
           rules: RiskRules = DEFAULT_RULES, stored_accounts: DataFrame | None = None) -> DataFrame:
    """One row per owned transaction with every input of the three rules (amount null counts as 0). Owners come from
    the batch's accounts, and from `stored_accounts` where the batch has none."""
    owned = txn_owner(transactions, accounts, stored_accounts)
    stored_devices = stored_devices.join(transactions.select("device_id"), on="device_id", how="left_semi")
    owned = with_auth_method(owned, auth_logs, rules)
    owned = with_device_status(owned, devices, stored_devices)
    owned = with_stored_daily_total(owned, stored_transactions)
    owned = with_strong_seen(owned, rules)
    return owned.withColumn("amount", F.coalesce("amount", F.lit(0).cast("decimal(15,2)"))).select(
        *ENRICHED_COLUMNS)


# Rules

def _alert(df: DataFrame, alert_type: str, level: str, description: Column, *extra: Column) -> DataFrame:
    return df.select("batch_id", "row_no", "customer_id", "transaction_id",
                     F.lit(alert_type).alias("alert_type"), F.lit(level).alias("alert_level"),
                     description.alias("description"), *extra)


def high_value_condition(rules: RiskRules = DEFAULT_RULES) -> Column:
    return (F.col("amount") > F.lit(rules.high_value_limit)) & ~rules.method_in(
        F.col("auth_method"), rules.high_value_strong)


def high_value_text(amount: Column) -> Column:
    return F.concat(F.lit("Transaction "), whole_units(amount), F.lit(" VND without strong auth"))


def limit_text(total: Column) -> Column:
    return F.concat(F.lit("Daily total "), whole_units(total), F.lit(" VND without strong auth"))


UNVERIFIED_TEXT = "Transaction from unverified device"


def high_value_alerts(enriched: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Rule 1: amount strictly above the limit and the method is not a rule-1 strong method."""
    return _alert(enriched.filter(high_value_condition(rules)), HIGH_VALUE, "HIGH", high_value_text(F.col("amount")))


def unverified_device_alerts(enriched: DataFrame) -> DataFrame:
    """Rule 2: the device is verified neither in the batch nor in the store."""
    return _alert(enriched.filter(~F.col("is_verified")), UNVERIFIED_DEVICE, "MEDIUM", F.lit(UNVERIFIED_TEXT))


_SCAN_SCHEMA = "batch_id int, customer_id long, chunk long, row_no long, transaction_id long, total decimal(25,2)"
_SCAN_ARROW = pa.schema([("batch_id", pa.int32()), ("customer_id", pa.int64()), ("chunk", pa.int64()), ("row_no", pa.int64()),
                         ("transaction_id", pa.int64()), ("total", pa.decimal128(25, 2))])


def steps_by_chunk(enriched: DataFrame, chunk_rows: int) -> DataFrame:
    """Rows without a strong login so far, in chunks of `chunk_rows` row numbers, with the amount sent `through` the row since
    the start of its customer's chunk."""
    through = Window.partitionBy("batch_id", "customer_id", "chunk").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    return (enriched.filter(~F.col("strong"))
            .select("batch_id", "customer_id", fixed_chunks("row_no", chunk_rows).alias("chunk"), "row_no", "transaction_id", "amount", "stored_total")
            .withColumn("through", F.sum("amount").over(through)))


def undecided_steps(steps: DataFrame, limit: Column) -> DataFrame:
    """What the running total has to be followed through: one row for each decided chunk, every row of the others.

    With S the total at a chunk's start, all its rows alert if S + least > limit, and none does if S + most <= limit. S
    itself lies between two sums over the chunks before: a row adds its amount once or twice. Chunks in which nothing
    alerts are left out at a customer's end.
    """
    keys = ["batch_id", "customer_id", "chunk"]
    amount = F.col("amount")
    chunks = steps.groupBy(*keys).agg(
        F.sum("amount").alias("sent"), F.sum(F.least(amount, amount * 2)).alias("low"), F.sum(F.greatest(amount, amount * 2)).alias("high"),
        F.min(F.col("through") + F.col("stored_total")).alias("least"),
        F.max(F.col("through") * 2 - amount + F.col("stored_total")).alias("most"))
    ordered = Window.partitionBy("batch_id", "customer_id").orderBy("chunk")
    before, onwards = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    low, high = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("low", "high"))
    state = F.when(low + F.col("least") > limit, "alert").when(high + F.col("most") <= limit, "silent").otherwise("open")
    chunks = chunks.withColumn("state", state).withColumn("needed", F.max(F.col("state") != "silent").over(onwards))
    chunks = chunks.filter("needed")
    moved = F.when(F.col("state") == "alert", F.col("sent")).otherwise(F.col("sent") * 2).cast("decimal(25,2)")
    decided = chunks.filter("state <> 'open'").select(*keys, "state", moved.alias("moved"))
    undecided = steps.join(chunks.filter("state = 'open'").select(*keys, "state"), keys)
    return undecided.drop("through").unionByName(decided, allowMissingColumns=True)


def _running_limit_scan(limit: Decimal):
    """Follows each customer's running total through rows sorted by (batch_id, customer_id, chunk, row_no).

    Gives the alerting rows of undecided chunks with their totals, and for each chunk in which every row alerts one row without
    row_no: the total at its start. The state is one sum, carried across Arrow batches.
    """

    def scan(batches):
        customer, running = None, Decimal(0)
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if customer != (row["batch_id"], row["customer_id"]):
                    customer, running = (row["batch_id"], row["customer_id"]), Decimal(0)
                if row["state"] == "open":
                    total = running + row["amount"] + row["stored_total"]
                    alerts = total > limit
                    running += row["amount"] if alerts else 2 * row["amount"]
                else:
                    total, alerts = running, row["state"] == "alert"
                    running += row["moved"]
                if alerts:
                    found.append(row | {"total": total})
            yield pa.RecordBatch.from_pylist(found, schema=_SCAN_ARROW)

    return scan


def running_limit_totals(enriched: DataFrame, rules: RiskRules = DEFAULT_RULES, workspace: Workspace | None = None,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rule 3 as the monitor computes it: rows that alert, with their running total.

    Per customer in row order, with S = 0 at the start, amount a and stored same-day total h:
    total = S + a + h; the row alerts when total > limit and strong is false; S then grows by a after an
    alert and by 2a otherwise. Dates never reset S. From a strong login on nothing alerts any more, so those rows go first.

    A customer's rows are cut into chunks of `chunk_rows` row numbers. Bounds on S decide most chunks as a whole, and only rows of
    the others, around the limit, are followed one by one. A customer with very many rows is so spread over many tasks.
    """
    workspace = workspace_for(enriched, workspace, "running-limit")
    keys = ["batch_id", "customer_id", "chunk"]
    steps = workspace.stash(steps_by_chunk(enriched, chunk_rows), "steps")
    followed = undecided_steps(steps, F.lit(rules.daily_limit)).repartition("batch_id", "customer_id").sortWithinPartitions(*keys, "row_no")
    found = workspace.stash(followed.mapInArrow(_running_limit_scan(rules.daily_limit), _SCAN_SCHEMA), "totals")
    starts = found.filter("row_no is null").select(*keys, F.col("total").alias("start"))
    total = (F.col("start") + F.col("through") + F.col("stored_total")).cast("decimal(25,2)")
    columns = ["batch_id", "row_no", "customer_id", "transaction_id", "total"]
    return steps.join(starts, keys).withColumn("total", total).select(*columns).unionByName(found.filter("row_no is not null").select(*columns))


def running_limit_alerts(enriched: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    totals = running_limit_totals(enriched, rules)
    return _alert(totals, DAILY_LIMIT, "HIGH", limit_text(F.col("total")), F.col("total"))


def daily_limit_alerts(enriched: DataFrame, stored_transactions: DataFrame, stored_accounts: DataFrame,
                       rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Rule 3 as documented: per customer and calendar day, stored plus batch so far above the limit.

    Rows with a timestamp are ordered by (ts, row_no) within (batch, customer, date). P is the running
    sum of amounts plus the customer's stored total for that date (stored transactions from accounts the
    store gives to the customer). A row alerts when P > limit and no row of that customer and date up to
    and including it has a strong method.
    """
    dated = enriched.filter(F.col("ts").isNotNull()).withColumn("txn_date", txn_date("ts"))
    wanted = dated.select("batch_id", "customer_id", "txn_date").distinct()
    owners = (stored_accounts.filter(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
              .select(F.col("account_id").alias("from_account_id"), F.col("customer_id")))
    since = F.col(VISIBLE_AFTER) if VISIBLE_AFTER in stored_transactions.columns else F.lit(None).cast("int")
    # the history is cut to the days of the batches before its owners are looked up
    stored = (stored_transactions.filter(F.col("ts").isNotNull())
              .select("from_account_id", txn_date("ts").alias("txn_date"), "amount", since.alias("__since"))
              .join(wanted.select("txn_date").distinct(), on="txn_date", how="left_semi")
              .groupBy("from_account_id", "txn_date", "__since").agg(F.sum("amount").alias("amount"))
              .join(owners, on="from_account_id", how="inner")
              .join(wanted, on=["customer_id", "txn_date"], how="inner")
              .filter(F.col("__since").isNull() | (F.col("__since") < F.col("batch_id")))
              .groupBy("batch_id", "customer_id", "txn_date").agg(F.sum("amount").alias("__stored_day")))
    order_key = F.struct("ts", "row_no")
    first_strong = (dated.filter(rules.method_in(F.col("auth_method"), rules.limit_strong))
                    .groupBy("batch_id", "customer_id", "txn_date")
                    .agg(F.min(order_key).alias("__first_strong")))
    minute_of_day = (F.hour("ts") * F.lit(60) + F.minute("ts")).cast("long")
    running = prefix_sum(dated, ["batch_id", "customer_id", "txn_date"], ["ts", "row_no"], F.col("amount"),
                         "__running", inclusive=True, chunk=minute_of_day)
    scored = (running.join(stored, on=["batch_id", "customer_id", "txn_date"], how="left")
              .join(first_strong, on=["batch_id", "customer_id", "txn_date"], how="left")
              .withColumn("total", (F.col("__running") + F.coalesce("__stored_day", F.lit(0))).cast("decimal(25,2)"))
              .withColumn("__strong", F.coalesce(order_key >= F.col("__first_strong"), F.lit(False))))
    alerting = scored.filter((F.col("total") > F.lit(rules.daily_limit)) & ~F.col("__strong"))
    return _alert(alerting, DAILY_LIMIT, "HIGH", limit_text(F.col("total")), F.col("total"))


def risk_alerts(enriched: DataFrame, as_of: dt.datetime | str, rules: RiskRules = DEFAULT_RULES,
                limit_alerts: DataFrame | None = None) -> DataFrame:
    """All alerts of each batch, numbered by alert_seq: by row_no, then rule 1, 2, 3.

    `limit_alerts` defaults to rule 3 as the monitor computes it. Numbering is a running count of
    alerts per batch built from chunk totals, never a window over a whole batch.
    """
    if limit_alerts is None:
        limit_alerts = running_limit_alerts(enriched, rules)
    limit_rows = limit_alerts.select("batch_id", "row_no", F.col("description").alias("__r3_text"))
    flagged = (enriched.join(limit_rows, on=["batch_id", "row_no"], how="left")
               .withColumn("__r1", high_value_condition(rules))
               .withColumn("__r2", ~F.col("is_verified"))
               .withColumn("__r3", F.col("__r3_text").isNotNull()))
    count = sum(F.col(c).cast("long") for c in ("__r1", "__r2", "__r3"))
    flagged = flagged.filter(F.col("__r1") | F.col("__r2") | F.col("__r3"))
    numbered = prefix_sum(flagged, ["batch_id"], ["row_no"], count, "__before", inclusive=False)
    r1 = F.col("__r1").cast("long")
    r2 = F.col("__r2").cast("long")
    entries = F.array_compact(F.array(
        F.when(F.col("__r1"), F.struct(F.lit(HIGH_VALUE).alias("alert_type"), F.lit("HIGH").alias("alert_level"),
                                       high_value_text(F.col("amount")).alias("description"),
                                       (F.col("__before") + 1).alias("alert_seq"))),
        F.when(F.col("__r2"), F.struct(F.lit(UNVERIFIED_DEVICE).alias("alert_type"),
                                       F.lit("MEDIUM").alias("alert_level"),
                                       F.lit(UNVERIFIED_TEXT).alias("description"),
                                       (F.col("__before") + r1 + 1).alias("alert_seq"))),
        F.when(F.col("__r3"), F.struct(F.lit(DAILY_LIMIT).alias("alert_type"), F.lit("HIGH").alias("alert_level"),
                                       F.col("__r3_text").alias("description"),
                                       (F.col("__before") + r1 + r2 + 1).alias("alert_seq"))),
    ))
    return numbered.select("batch_id", "row_no", "customer_id", "transaction_id", F.inline(entries)).select(
        *ALERT_COLUMNS, "alert_seq", F.lit(as_of).cast("timestamp_ntz").alias("created_at"))


def assign_alert_ids(alerts: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """alert_id = largest stored id (0 if none) + position in (batch_id, alert_seq) order.

    Positions come from per-batch alert counts turned into offsets; alert_seq numbers a batch from 1.
    """
    start = stored_alerts.select(F.coalesce(F.max("alert_id"), F.lit(0).cast("long"))).scalar()
    per_batch = alerts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("__n"))
    offsets = prefix_sum(per_batch, [], ["batch_id"], F.col("__n"), "__before", inclusive=False,
                         chunk=F.lit(0)).select("batch_id", "__before")
    # One row per batch: a bound that makes broadcasting the offsets safe.
    return (alerts.join(F.broadcast(offsets), on="batch_id", how="inner")
            .withColumn("alert_id", start + F.col("__before") + F.col("alert_seq"))
            .drop("__before"))


def violation_counts(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Alerts per batch, for every batch that has at least one transaction row (0 when none)."""
    batches = transactions.select("batch_id").distinct()
    counts = alerts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_alerts"))
    return (batches.join(F.broadcast(counts), on="batch_id", how="left")
            .select("batch_id", F.coalesce("n_alerts", F.lit(0).cast("long")).alias("n_alerts")))
