"""Worked cases of the risk rules, on enriched rows built here (amounts in millions, limit 20)."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import risk

SCHEMA = ("batch_id int, row_no long, transaction_id long, customer_id long, from_account_id long, "
          "device_id long, amount decimal(15,2), ts timestamp_ntz, auth_method string, is_verified boolean, "
          "stored_total decimal(25,2), strong boolean")
DAY = dt.datetime(2026, 3, 2, 9, 0, 0)


def _rows(spark, amounts, methods=None, days=None, stored=None, customer=7):
    rows = []
    seen_strong = False
    for i, a in enumerate(amounts):
        m = (methods or {}).get(i, "PASSWORD")
        seen_strong = seen_strong or m in ("BIOMETRIC", "OTP")
        ts = DAY + dt.timedelta(days=(days or {}).get(i, 0), minutes=i)
        h = Decimal((stored or {}).get(i, 0)) * 1_000_000
        rows.append((1, i, 100 + i, customer, 55, 9, Decimal(a) * 1_000_000, ts, m, True, h, seen_strong))
    return spark.createDataFrame(rows, SCHEMA)


def _running(spark, amounts, **kw):
    out = risk.running_limit_alerts(_rows(spark, amounts, **kw)).collect()
    return {r.row_no: r.total / 1_000_000 for r in out}


def test_running_total_adds_twice_without_alert(spark):
    assert _running(spark, [6, 6, 3, 1]) == {2: 27, 3: 28}


def test_running_total_never_resets_across_dates(spark):
    assert _running(spark, [8, 8], days={1: 1}) == {1: 24}


def test_running_total_with_negative_amounts(spark):
    assert _running(spark, [25, -20, 6, 4]) == {0: 25}


def test_running_total_stops_after_strong_login(spark):
    assert _running(spark, [25, 1, 25], methods={1: "OTP"}) == {0: 25}


def test_running_total_includes_stored_same_day_total(spark):
    assert _running(spark, [6], stored={0: 15}) == {0: 21}


def test_running_total_per_customer(spark):
    both = _rows(spark, [15, 15]).unionByName(_rows(spark, [15, 15], customer=8))
    out = risk.running_limit_alerts(both).collect()
    assert sorted((r.customer_id, r.row_no) for r in out) == [(7, 1), (8, 1)]


def _daily(spark, amounts, **kw):
    enriched = _rows(spark, amounts, **kw)
    empty_txn = spark.createDataFrame([], "transaction_id long, from_account_id long, to_account_id long, "
                                          "device_id long, txn_type string, amount decimal(15,2), ts timestamp_ntz")
    empty_acc = spark.createDataFrame([], "account_id long, customer_id long, account_type string, "
                                          "balance decimal(15,2), currency string, status string")
    out = risk.daily_limit_alerts(enriched, empty_txn, empty_acc).collect()
    return sorted(r.row_no for r in out)


def test_calendar_day_rule(spark):
    assert _daily(spark, [6, 6, 3, 1]) == []
    assert _daily(spark, [8, 8], days={1: 1}) == []
    assert _daily(spark, [20, 1]) == [1]
    assert _daily(spark, [25, -20, 6, 4]) == [0]
    assert _daily(spark, [25, 1, 25], methods={1: "OTP"}) == [0]


def test_high_value_boundaries_and_descriptions(spark):
    rows = [(1, 0, 1, 7, 55, 9, Decimal("10000000.00"), DAY, "PASSWORD", True, Decimal(0), False),
            (1, 1, 2, 7, 55, 9, Decimal("10000000.01"), DAY, "Biometric", True, Decimal(0), False),
            (1, 2, 3, 7, 55, 9, Decimal("15000000.00"), DAY, "BIOMETRIC", True, Decimal(0), True),
            (1, 3, 4, 7, 55, 9, Decimal("10000001.50"), DAY, "OTP", True, Decimal(0), True)]
    out = {r.row_no: r.description for r in risk.high_value_alerts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: "Transaction 10,000,000 VND without strong auth",
                   3: "Transaction 10,000,002 VND without strong auth"}


def test_running_total_keeps_large_ids_beside_nulls(spark):
    from pyspark.sql import functions as F

    large = 2 ** 53 + 1
    rows = _rows(spark, [25, 25, 25]).withColumn("transaction_id", F.when(F.col("row_no") != 1, F.lit(large) + F.col("row_no")))
    found = {r.row_no: r.transaction_id for r in risk.running_limit_totals(rows).collect()}
    assert found == {0: large, 1: None, 2: large + 2}


def test_only_rows_around_the_limit_are_followed_one_by_one(spark):
    """One customer sends 40,000 of 40,100 transactions; the total passes the limit within the second chunk."""
    from pyspark.sql import functions as F

    rows = spark.range(40_100).select(
        F.lit(1).alias("batch_id"), F.col("id").alias("row_no"), F.col("id").alias("transaction_id"),
        F.when(F.col("id") % 401 == 0, F.col("id")).otherwise(-7).alias("customer_id"),
        F.lit(7000).cast("decimal(15,2)").alias("amount"), F.lit(0).cast("decimal(25,2)").alias("stored_total"), F.lit(False).alias("strong"))
    found = {r.row_no: r.total for r in risk.running_limit_totals(rows, chunk_rows=1000).collect()}
    running, want = 0, {}
    for i in range(40_100):
        if i % 401:
            total = running + 7000
            if total > 20_000_000:
                want[i] = total
            running += 7000 if i in want else 14_000
    assert found == want and len(want) > 38_000

    followed = risk.undecided_steps(risk.steps_by_chunk(rows, 1000), F.lit(Decimal(20_000_000)))
    assert followed.filter("state = 'open'").count() <= 3000
