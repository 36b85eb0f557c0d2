"""Settings for jobs on key tables, which Parquet packs far smaller than they are in memory. The tables are made up for the test."""

from ledgerlens.session import KEY_TABLES_CONF, session_settings
from ledgerlens.sources.workspace import Workspace


def test_key_tables_are_not_broadcast_by_the_size_of_their_files(spark):
    workspace = Workspace(spark, purpose="keys", conf=KEY_TABLES_CONF)
    keys = workspace.stash(spark.range(4_000_000).selectExpr("id", "1 AS batch_id"), "keys").select("batch_id")
    wanted = spark.range(10_000_000).selectExpr("id AS batch_id")

    def plan() -> str:
        return wanted.join(keys, "batch_id", "left_semi")._jdf.queryExecution().executedPlan().toString()

    before = plan()
    with session_settings(spark, KEY_TABLES_CONF):
        within = plan()
    assert "BroadcastHashJoin" in before and "BroadcastHashJoin" not in within
    assert "BroadcastHashJoin" in plan()
