"""Live reports computed by streaming the landing tables equal the same aggregates over the tables."""

from ledgerlens.plans import reports_sql
from ledgerlens.streaming import live_reports

from oracle import assert_same, connect


def test_streamed_success_rate_matches_sql(spark, small_dir):
    df = live_reports.streaming_auth_success_rate(spark, small_dir)
    assert assert_same(df, connect(small_dir), reports_sql.LANDING_AUTH_SUCCESS_RATE_SQL) == 14


def test_streamed_daily_trend_matches_sql(spark, odd_dir):
    df = live_reports.streaming_daily_trend(spark, odd_dir)
    assert assert_same(df, connect(odd_dir), reports_sql.LANDING_DAILY_TREND_SQL) > 0


def test_streamed_report_reads_a_table_of_part_files(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/landing_auth_logs.parquet").repartition(3).write.parquet(f"{scratch}/landing_auth_logs.parquet")
    df = live_reports.streaming_auth_success_rate(spark, scratch)
    assert assert_same(df, connect(small_dir), reports_sql.LANDING_AUTH_SUCCESS_RATE_SQL) == 14
