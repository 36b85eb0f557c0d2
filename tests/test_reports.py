"""Report jobs against reference SQL, plus edge cases on rows built here."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import reports
from ledgerlens.plans import reports as jobs
from ledgerlens.plans import reports_sql as sql
from ledgerlens.schemas import TABLES

from oracle import assert_same, connect

CASES = [
    (jobs.table_counts, sql.TABLE_COUNTS_SQL),
    (jobs.devices_per_customer, sql.DEVICES_PER_CUSTOMER_SQL),
    (jobs.device_verification_counts, sql.DEVICE_VERIFICATION_COUNTS_SQL),
    (jobs.account_type_counts, sql.ACCOUNT_TYPE_COUNTS_SQL),
    (jobs.balance_box_stats, sql.BALANCE_BOX_STATS_SQL),
    (jobs.amount_histogram, sql.AMOUNT_HISTOGRAM_SQL),
    (jobs.daily_transaction_trend, sql.DAILY_TRANSACTION_TREND_SQL),
    (jobs.auth_method_counts, sql.AUTH_METHOD_COUNTS_SQL),
    (jobs.auth_success_rate, sql.AUTH_SUCCESS_RATE_SQL),
    (jobs.ordered_value_counts, sql.ORDERED_VALUE_COUNTS_SQL),
    (jobs.customer_alert_summary, sql.CUSTOMER_ALERT_SUMMARY_SQL),
    (jobs.alerts_by_day, sql.ALERTS_BY_DAY_SQL),
    (jobs.stored_daily_limit_breaches, sql.STORED_DAILY_LIMIT_BREACHES_SQL),
    (jobs.scan_stored_table, sql.SCAN_STORED_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_reference_sql(spark, small_dir, odd_dir, job, query, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert assert_same(job(spark, data_dir), connect(data_dir), query, label=job.__name__) > 0


def _accounts(spark, rows):
    spec = TABLES["accounts"]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.names) for r in rows], spec.schema)


def test_box_stats_by_hand(spark):
    from decimal import Decimal as D
    rows = [dict(account_id=i, account_type="A", balance=D(v)) for i, v in enumerate(["1", "2", "3", "4", "100"])]
    rows.append(dict(account_id=99, account_type="A", balance=None))
    rows.append(dict(account_id=98, account_type=None, balance=D("5")))
    out = reports.balance_box_stats(_accounts(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.n, r.min, r.q1, r.median, r.q3, r.max) == (5, 1.0, 2.0, 3.0, 4.0, 100.0)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1.0, 4.0, 1)


def test_histogram_edges(spark):
    from decimal import Decimal as D
    spec = TABLES["transactions"]
    one = spark.createDataFrame([(1, None, None, None, None, D("5.00"), None)] * 3, spec.schema)
    rows = reports.amount_histogram(one).collect()
    assert len(rows) == 30 and {r.bin: r.n for r in rows}[1] == 3 and sum(r.n for r in rows) == 3
    none = spark.createDataFrame([(1, None, None, None, None, None, None)], spec.schema)
    assert reports.amount_histogram(none).count() == 0


def test_success_rate_of_empty_table(spark):
    spec = TABLES["auth_logs"]
    r = reports.auth_success_rate(spark.createDataFrame([], spec.schema)).collect()[0]
    assert (r.n_logins, r.n_success, r.rate, r.band, r.meets_target) == (0, 0, 0.0, "low", False)


def test_approximate_quartiles_are_members_within_rank_error(spark, small_dir):
    accounts = jobs.scan_stored_table(spark, small_dir, "stored_accounts")
    approx = {r.account_type: r for r in reports.balance_quantiles_approx(accounts).collect()}
    values = {}
    for r in accounts.filter(F.col("account_type").isNotNull() & F.col("balance").isNotNull()).collect():
        values.setdefault(r.account_type, []).append(r.balance)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[t].n == n
        for p, v in ((0.25, approx[t].q1), (0.5, approx[t].median), (0.75, approx[t].q3)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks, (t, p, v)
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_dashboard_refresh_writes_every_report(spark, small_dir):
    out = {r.report: r.n_rows for r in jobs.dashboard_refresh(spark, small_dir).collect()}
    assert out["table_counts"] == 6 and out["amount_histogram"] == 30 and out["auth_success_rate"] == 1


def test_a_report_with_a_row_per_customer_is_written_by_several_tasks(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which joins tables as small as these
    try:
        path = {r.report: r.path for r in jobs.dashboard_refresh(spark, small_dir).collect()}["customer_alert_summary"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(path).inputFiles()) > 1
