"""Reports over the grown store, and the jobs that create or append to stored tables."""

from ledgerlens.plans import load
from ledgerlens.schemas import STORED_TABLES


def test_created_tables_have_the_columns_of_the_given_ones(spark, small_dir):
    found = [tuple(r) for r in load.create_tables(spark, small_dir).collect()]
    want = [(s.stored, f.name, i, f.dataType.simpleString()) for s in STORED_TABLES
            for i, f in enumerate(spark.read.parquet(f"{small_dir}/{s.stored}.parquet").schema, 1)]
    assert found == want


def test_appended_logins_are_those_that_a_load_adds(spark, small_dir):
    row = load.append_table(spark, small_dir).first()
    want = sum(r.rows_loaded for r in load.load_batch(spark, small_dir).collect() if r.table_name == "stored_auth_logs")
    assert row.rows_appended == want > 0 and row.rows_after == row.rows_before + row.rows_appended
