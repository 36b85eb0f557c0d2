"""Seeded generation: same rows at any partitioning, the key-reuse law, and the stated rates."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerlens.operators import generate
from ledgerlens.sources.tables import read_stored_table
from ledgerlens.sources.workspace import Workspace

AS_OF = dt.datetime(2026, 3, 16)


def _rows(df, key="row_index"):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: t[0])


def test_same_rows_at_any_partitioning(spark, small_dir):
    stored = read_stored_table(spark, small_dir, "stored_customers")
    ws = Workspace(spark, purpose="test-gen")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = _rows(generate.devices(stored.repartition(7), 7, AS_OF, ws))
    b = _rows(generate.customers(spark, stored.repartition(2), 300, 7, ws))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == _rows(generate.devices(stored.coalesce(1), 7, AS_OF, ws))
    assert b == _rows(generate.customers(spark, stored, 300, 7, ws))


def _within_four_se(hits, n, p):
    return abs(hits / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_reuse_law_and_rate(spark):
    ws = Workspace(spark, purpose="test-gen")
    keys = spark.range(20000).selectExpr("id * 3 + 11 AS k")
    rows = sorted(generate.duplicate_keys(keys, "k", 0.3, 5, ws).collect(), key=lambda r: r.row_index)
    assert [r.row_index for r in rows] == list(range(20000))
    seen = set()
    for r in rows:
        assert r.reused == (r.key in seen)
        seen.add(r.key)
    assert not rows[0].reused
    assert _within_four_se(sum(r.reused for r in rows[1:]), len(rows) - 1, 0.3)


def test_generated_customers_and_children(spark, small_dir):
    ws = Workspace(spark, purpose="test-gen")
    stored = read_stored_table(spark, small_dir, "stored_customers")
    stored_ids = {r.customer_id for r in stored.collect()}
    rows = generate.customers(spark, stored, 2000, 11, ws).collect()
    assert len(rows) == 2000 and len({r.username for r in rows}) == 2000
    assert all(len(r.national_id) == 12 and r.national_id.isdigit() for r in rows)
    assert all(len(r.password_hash) == 12 and r.password_hash.isalnum() for r in rows)
    assert not ({r.customer_id for r in rows} & stored_ids) and min(r.customer_id for r in rows) >= 1000
    devices = generate.devices(stored, 11, AS_OF, ws).collect()
    per = {}
    for d in devices:
        per[d.customer_id] = per.get(d.customer_id, 0) + 1
        assert AS_OF - dt.timedelta(days=30) <= d.last_used <= AS_OF
    assert set(per.values()) <= {1, 2, 3} and set(per) == stored_ids
    assert _within_four_se(sum(d.is_verified for d in devices), len(devices), 0.5)
    txns = generate.transactions(read_stored_table(spark, small_dir, "stored_accounts"),
                                 read_stored_table(spark, small_dir, "stored_devices"), 500, 11, AS_OF, ws).collect()
    assert len(txns) == 500
    assert all(t.from_account_id != t.to_account_id for t in txns)
    assert all(20_000_000 <= t.amount <= 100_000_000 for t in txns)


def test_exactly_n_transactions_even_if_devices_have_no_owner(spark, odd_dir):
    accounts, devices = (read_stored_table(spark, odd_dir, f"stored_{t}") for t in ("accounts", "devices"))
    ws = Workspace(spark, purpose="test-gen")
    assert generate.transactions(accounts, devices, 500, 7, AS_OF, ws).count() == 500
    ownerless = devices.withColumn("customer_id", F.lit(None).cast("long"))
    assert generate.transactions(accounts, ownerless, 100, 7, AS_OF, ws).count() == 100
