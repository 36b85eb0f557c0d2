"""Jobs over the history against reference SQL, and how evenly ordered rows are dealt out."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import range_chunks
from ledgerlens.plans import history, history_sql

from oracle import assert_same, connect

CASES = [
    (history.device_sharing, history_sql.DEVICE_SHARING_SQL),
    (history.linked_customer_groups, history_sql.LINKED_CUSTOMER_GROUPS_SQL),
    (history.reaudit_history, history_sql.REAUDIT_HISTORY_SQL),
    (history.customer_risk_profile, history_sql.CUSTOMER_RISK_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_job_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, data_dir), connect(data_dir), sql, label=job.__name__) > 0


def test_an_extreme_value_leaves_no_chunk_with_most_rows(spark):
    rows = spark.range(20000).select(F.when(F.col("id") == 7, 10 ** 15).otherwise(F.col("id")).alias("x"))
    chunked = rows.withColumn("chunk", range_chunks(rows, "x", target_chunks=64)).groupBy("chunk").agg(
        F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).orderBy("chunk").collect()
    assert max(r.n for r in chunked) < 1000 and len(chunked) == 64
    assert all(a.hi < b.lo for a, b in zip(chunked, chunked[1:]))
