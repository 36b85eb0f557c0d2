"""Seeded generation of related banking tables, with deliberate key reuse.

Every random draw is a hash of (seed, column tag, row index), so the same input, parameters and seed
give the same rows whatever the partitioning. Row indexes come from running counts over chunks (no
window over a whole table). Key reuse imitates upstream systems that resend keys: with a set probability a row takes
the key of a uniformly chosen earlier row; chains of reuse (a row reusing a row that itself reused one)
are resolved by pointer jumping, a few self-joins whose number grows with the logarithm of the
longest chain, so a row is marked reused exactly when its key occurred at a smaller row index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import position, prefix_sum, range_chunks
from ledgerlens.sources.workspace import Workspace

# Key reuse rates of the upstream systems, per table.
REUSE_RATES = {"customers": 0.2, "devices": 0.15, "accounts": 0.1, "transactions": 0.25, "auth_logs": 0.3}
# First fresh id per table; ids grow from there with the row index.
FIRST_IDS = {"customers": 1_000, "devices": 10_000, "accounts": 100_000, "transactions": 1_000_000,
             "auth_logs": 10_000}

DEVICE_TYPES = ["Phone", "Tablet", "Laptop"]
ACCOUNT_TYPES = ["CHECKING", "SAVINGS", "BUSINESS"]
CURRENCIES = ["USD", "VND", "EUR"]
STATUSES = ["ACTIVE", "FROZEN", "CLOSED"]
TXN_TYPES = ["TRANSFER", "PAYMENT"]
AUTH_METHODS = ["OTP", "Biometric", "Password"]
AUTH_STATUSES = ["SUCCESS", "FAIL"]
# Invented text parts for names, addresses and device descriptions.
FAMILY_NAMES = ["Nguyen", "Tran", "Le", "Pham", "Hoang", "Vo", "Dang", "Bui", "Do", "Ngo"]
GIVEN_NAMES = ["An", "Binh", "Chi", "Dung", "Giang", "Hanh", "Khoa", "Lan", "Minh", "Thao"]
STREETS = ["Le Loi", "Tran Hung Dao", "Hai Ba Trung", "Nguyen Hue", "Ly Thuong Kiet", "Pasteur"]
CITIES = ["Ha Noi", "Da Nang", "Hue", "Can Tho", "Hai Phong", "Nha Trang"]
PLATFORMS = ["Windows NT 10.0; Win64; x64", "Macintosh; Intel Mac OS X 13_4", "Linux; Android 14",
             "iPhone; CPU iPhone OS 17_2 like Mac OS X", "iPad; CPU OS 16_6 like Mac OS X"]
BROWSERS = ["Chrome/120.0", "Firefox/121.0", "Safari/605.1.15", "Edg/120.0"]
PASSWORD_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

TWO_POW_53 = float(1 << 53)


def uniform(seed: int, tag: str, index: Column) -> Column:
    """A draw uniform on [0, 1) from (seed, tag, index); independent across tags and indexes."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), index)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(TWO_POW_53))


def below(seed: int, tag: str, index: Column, n: Column | int) -> Column:
    """A draw uniform on the integers 0..n-1."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.floor(uniform(seed, tag, index) * n_col).cast("long")


def pick(seed: int, tag: str, index: Column, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (below(seed, tag, index, len(values)) + 1).cast("int"))


def indexed(df: DataFrame, order_cols: list[str], out_col: str = "row_index") -> DataFrame:
    """Number rows 0.. in `order_cols` order (which must not tie)."""
    return position(df, [], order_cols, out_col, chunk=range_chunks(df, order_cols[0]), start=0)


def resolve_reuse(rows: DataFrame, rate: float, seed: int, tag: str, ws: Workspace) -> DataFrame:
    """Given rows with row_index 0..n-1 and a unique `own_key`, add `key` and `reused`.

    Row i > 0 reuses with probability `rate`, taking the key of row floor(u * i); following those
    pointers to a row that does not reuse gives the key. Pointer jumping halves every chain per round.
    """
    i = F.col("row_index")
    reuses = (i > 0) & (uniform(seed, f"{tag}:reuse", i) < F.lit(rate))
    ptr = F.when(reuses, F.floor(uniform(seed, f"{tag}:pick", i) * i).cast("long")).otherwise(i)
    links = ws.stash(rows.select("row_index", ptr.alias("ptr"), reuses.alias("reused")), f"{tag}-links")
    while True:
        step = links.alias("a").join(links.select(F.col("row_index").alias("p"), F.col("ptr").alias("pp")).alias("b"),
                                     F.col("a.ptr") == F.col("b.p"), "inner")
        moved = step.filter(F.col("pp") != F.col("ptr"))
        if moved.isEmpty():
            break
        links = ws.stash(step.select("row_index", F.col("pp").alias("ptr"), "reused"), f"{tag}-links")
    roots = rows.select(F.col("row_index").alias("ptr"), F.col("own_key").alias("key"))
    return (rows.join(links, on="row_index", how="inner").join(roots, on="ptr", how="inner").drop("ptr"))


def duplicate_keys(df: DataFrame, key: str, rate: float, seed: int, ws: Workspace) -> DataFrame:
    """One row per input row in increasing `key` order: row_index, the key after reuse, and reused."""
    rows = indexed(df.select(F.col(key).alias("own_key")), ["own_key"])
    return resolve_reuse(rows, rate, seed, "keys", ws).select("row_index", "key", "reused")


def _fresh_after(existing: DataFrame, key: str, floor: int) -> Column:
    """First fresh id: at least `floor` and above every existing id."""
    top = existing.select(F.max(key)).scalar()
    return F.greatest(F.lit(floor).cast("long"), F.coalesce(top + F.lit(1), F.lit(floor).cast("long")))


def customers(spark, stored: DataFrame, n: int, seed: int, ws: Workspace) -> DataFrame:
    rows = spark.range(n).select(F.col("id").alias("row_index"))
    i = F.col("row_index")
    rows = rows.withColumn("own_key", _fresh_after(stored, "customer_id", FIRST_IDS["customers"]) + i)
    keyed = resolve_reuse(rows, REUSE_RATES["customers"], seed, "customers", ws)
    digits = F.lpad(below(seed, "national_id", i, 10 ** 12).cast("string"), 12, "0")
    password = F.concat(*[F.substring(F.lit(PASSWORD_CHARS), (below(seed, f"pw{k}", i, len(PASSWORD_CHARS)) + 1)
                                      .cast("int"), 1) for k in range(12)])
    return keyed.select(
        "row_index", F.col("key").alias("customer_id"), digits.alias("national_id"),
        F.concat_ws(" ", pick(seed, "family", i, FAMILY_NAMES), pick(seed, "given", i, GIVEN_NAMES)).alias("name"),
        F.concat((below(seed, "house", i, 300) + 1).cast("string"), F.lit(" "), pick(seed, "street", i, STREETS),
                 F.lit(", "), pick(seed, "city", i, CITIES)).alias("address"),
        F.concat(F.lit("09"), F.lpad(below(seed, "phone", i, 10 ** 8).cast("string"), 8, "0")).alias("contact"),
        F.concat(F.lit("user"), i.cast("string")).alias("username"),
        password.alias("password_hash"))


def _per_owner(owners: DataFrame, seed: int, tag: str, ws: Workspace) -> DataFrame:
    """1 to 3 child rows per owner row (owners in increasing customer_id), numbered in owner order."""
    base = indexed(owners.select("customer_id"), ["customer_id"], "owner_index")
    k = below(seed, f"{tag}:count", F.col("owner_index"), 3) + 1
    counted = base.withColumn("__k", k)
    offsets = prefix_sum(counted, [], ["owner_index"], F.col("__k"), "__before", inclusive=False,
                         chunk=F.floor(F.col("owner_index") / F.lit(1 << 16)).cast("long"))
    children = offsets.select("customer_id", F.posexplode(F.sequence(F.lit(0), F.col("__k") - 1)).alias("__j", "__x"),
                              "__before")
    return ws.stash(children.select("customer_id", (F.col("__before") + F.col("__j")).alias("row_index")),
                    f"{tag}-rows")


def devices(stored_customers: DataFrame, seed: int, as_of: dt.datetime, ws: Workspace) -> DataFrame:
    rows = _per_owner(stored_customers, seed, "devices", ws)
    i = F.col("row_index")
    rows = rows.withColumn("own_key", F.lit(FIRST_IDS["devices"]).cast("long") + i)
    keyed = resolve_reuse(rows, REUSE_RATES["devices"], seed, "devices", ws)
    micros = below(seed, "last_used", i, 30 * 86_400_000_000)
    agent = F.concat(F.lit("Mozilla/5.0 ("), pick(seed, "platform", i, PLATFORMS), F.lit(") "),
                     pick(seed, "browser", i, BROWSERS))
    return keyed.select(
        "row_index", F.col("key").alias("device_id"), "customer_id", pick(seed, "device_type", i, DEVICE_TYPES)
        .alias("device_type"), agent.alias("device_info"),
        (uniform(seed, "verified", i) < F.lit(0.5)).alias("is_verified"),
        F.timestamp_add("MICROSECOND", -micros, F.lit(as_of).cast("timestamp_ntz")).alias("last_used"))


def accounts(stored_customers: DataFrame, seed: int, ws: Workspace) -> DataFrame:
    rows = _per_owner(stored_customers, seed, "accounts", ws)
    i = F.col("row_index")
    rows = rows.withColumn("own_key", F.lit(FIRST_IDS["accounts"]).cast("long") + i)
    keyed = resolve_reuse(rows, REUSE_RATES["accounts"], seed, "accounts", ws)
    cents = F.lit(100_000) + below(seed, "balance", i, 99_900_001)
    return keyed.select(
        "row_index", F.col("key").alias("account_id"), "customer_id",
        pick(seed, "account_type", i, ACCOUNT_TYPES).alias("account_type"),
        (cents.cast("decimal(17,0)") / F.lit(100)).cast("decimal(15,2)").alias("balance"),
        pick(seed, "currency", i, CURRENCIES).alias("currency"), pick(seed, "status", i, STATUSES).alias("status"))


def _device_choice(devices_df: DataFrame, ws: Workspace) -> tuple[DataFrame, DataFrame, Column]:
    """Devices numbered 0.. by (customer_id, device_id), each customer's first number and count, and
    the total number of devices."""
    numbered = ws.stash(indexed(devices_df.select("customer_id", "device_id"), ["customer_id", "device_id"],
                                "dev_index"), "device-index")
    per_owner = (numbered.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.min("dev_index").alias("__first_dev"), F.count(F.lit(1)).alias("__n_dev")))
    total = numbered.select(F.count(F.lit(1))).scalar()
    return numbered, per_owner, total


def transactions(stored_accounts: DataFrame, stored_devices: DataFrame, n: int, seed: int, as_of: dt.datetime,
                 ws: Workspace) -> DataFrame:
    spark = stored_accounts.sparkSession
    accts = ws.stash(indexed(stored_accounts.select("account_id", "customer_id"), ["account_id"], "acct_index"),
                     "account-index")
    n_acct = accts.select(F.count(F.lit(1))).scalar()
    numbered, per_owner, n_dev = _device_choice(stored_devices, ws)
    rows = spark.range(n).select(F.col("id").alias("row_index")).filter(n_acct >= F.lit(2))
    i = F.col("row_index")
    frm = below(seed, "from", i, n_acct)
    other = below(seed, "to", i, n_acct - F.lit(1))
    rows = rows.select("row_index", frm.alias("__from"),
                       F.when(other < frm, other).otherwise(other + F.lit(1)).alias("__to"))
    rows = (rows.join(accts.select(F.col("acct_index").alias("__from"), F.col("account_id").alias("from_account_id"),
                                   F.col("customer_id").alias("__owner")), on="__from")
            .join(accts.select(F.col("acct_index").alias("__to"), F.col("account_id").alias("to_account_id")), on="__to")
            .join(per_owner.withColumnRenamed("customer_id", "__owner"), on="__owner", how="left"))
    dev_pick = F.when(F.col("__n_dev").isNotNull(),
                      F.col("__first_dev") + below(seed, "device", i, F.col("__n_dev"))).otherwise(
        below(seed, "device", i, n_dev))
    rows = rows.withColumn("dev_index", dev_pick).join(numbered.select("dev_index", "device_id"), on="dev_index")
    rows = rows.withColumn("own_key", F.lit(FIRST_IDS["transactions"]).cast("long") + i)
    keyed = resolve_reuse(rows, REUSE_RATES["transactions"], seed, "transactions", ws)
    cents = F.lit(2_000_000_000) + below(seed, "amount", i, 8_000_000_001)
    micros = below(seed, "ts", i, 10 * 86_400_000_000)
    return keyed.select(
        "row_index", F.col("key").alias("transaction_id"), "from_account_id", "to_account_id", "device_id",
        pick(seed, "txn_type", i, TXN_TYPES).alias("txn_type"),
        (cents.cast("decimal(17,0)") / F.lit(100)).cast("decimal(15,2)").alias("amount"),
        F.timestamp_add("MICROSECOND", -micros, F.lit(as_of).cast("timestamp_ntz")).alias("ts"))


def auth_logs(stored_customers: DataFrame, stored_devices: DataFrame, n: int, seed: int, as_of: dt.datetime,
              ws: Workspace) -> DataFrame:
    spark = stored_customers.sparkSession
    custs = ws.stash(indexed(stored_customers.select("customer_id"), ["customer_id"], "cust_index"), "customer-index")
    n_cust = custs.select(F.count(F.lit(1))).scalar()
    numbered, per_owner, n_dev = _device_choice(stored_devices, ws)
    owned = ws.stash(indexed(numbered.filter(F.col("customer_id").isNotNull()), ["dev_index"], "owned_index"),
                     "owned-devices")
    n_owned = owned.select(F.count(F.lit(1))).scalar()
    rows = spark.range(n).select(F.col("id").alias("row_index")).filter((n_cust > 0) & (n_dev > 0))
    i = F.col("row_index")
    rows = (rows.withColumn("cust_index", below(seed, "customer", i, n_cust))
            .join(custs.select("cust_index", F.col("customer_id").alias("__chosen")), on="cust_index")
            .join(per_owner.withColumnRenamed("customer_id", "__chosen"), on="__chosen", how="left"))
    own_pick = F.col("__first_dev") + below(seed, "device", i, F.coalesce(F.col("__n_dev"), F.lit(1)))
    rows = (rows.withColumn("dev_index", F.when(F.col("__n_dev").isNotNull(), own_pick))
            .withColumn("owned_index", F.when(F.col("__n_dev").isNull(), below(seed, "any_device", i, n_owned))))
    mine = rows.filter(F.col("dev_index").isNotNull()).join(numbered.select("dev_index", "device_id"), on="dev_index") \
        .withColumn("customer_id", F.col("__chosen"))
    others = rows.filter(F.col("owned_index").isNotNull()).join(
        owned.select("owned_index", "device_id", "customer_id"), on="owned_index")
    rows = mine.unionByName(others, allowMissingColumns=True)
    rows = rows.withColumn("own_key", F.lit(FIRST_IDS["auth_logs"]).cast("long") + i)
    keyed = resolve_reuse(rows, REUSE_RATES["auth_logs"], seed, "auth_logs", ws)
    micros = below(seed, "ts", i, 7 * 86_400_000_000)
    return keyed.select(
        "row_index", F.col("key").alias("auth_id"), "customer_id", "device_id",
        pick(seed, "auth_method", i, AUTH_METHODS).alias("auth_method"),
        pick(seed, "auth_status", i, AUTH_STATUSES).alias("auth_status"),
        F.timestamp_add("MICROSECOND", -micros, F.lit(as_of).cast("timestamp_ntz")).alias("ts"))
