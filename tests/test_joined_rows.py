"""Full rows meet their decisions in one written join, however many outputs read them."""

from ledgerlens.operators import quality
from ledgerlens.sources.tables import read_landing, read_store


def test_rows_are_joined_once(spark, small_dir):
    checked = quality.validate(read_landing(spark, small_dir), read_store(spark, small_dir))
    plan = quality.clean_rows(checked, "transactions")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert checked.rows("transactions").count() == checked.landing["transactions"].count()
