"""A table's rows are read once to decide them, and once more for those with a missing key."""

import re

from ledgerlens.operators import quality
from ledgerlens.sources.tables import read_landing, read_store
from ledgerlens.sources.workspace import Workspace


class PlanKeeper(Workspace):
    """Keeps the plan of every table it writes."""

    def __init__(self, spark):
        super().__init__(spark, purpose="plans")
        self.plans = {}

    def stash(self, df, name):
        self.plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return super().stash(df, name)


def test_rows_are_read_once_to_decide_them(spark, small_dir):
    workspace = PlanKeeper(spark)
    quality.validate(read_landing(spark, small_dir), read_store(spark, small_dir), workspace)
    reads = re.findall(r"Relation ?\[transaction_id[^\]]*row_no", workspace.plans["decisions-transactions"])
    assert len(reads) == 2


def test_state_of_a_row_travels_in_one_number(spark):
    columns = ["batch_id", "failed", *quality.FLAGS]
    rows = [(batch, failed, *((n >> i) % 2 == 1 for i in range(len(quality.FLAGS))))
            for n, (batch, failed) in enumerate([(None, 0), (-2 ** 31, 1), (-1, 3), (0, 0), (14, 2), (2 ** 31 - 1, 255)])]
    df = spark.createDataFrame(rows, "batch_id int, failed int, " + ", ".join(f"{name} boolean" for name in quality.FLAGS))
    packed = df.select(quality._packed(df.batch_id, df.failed, {name: df[name] for name in quality.FLAGS}).alias("state"))
    batch, failed, flags = quality._unpacked(packed.state)
    found = packed.select(batch, failed, *flags.values()).toDF(*columns).collect()
    assert packed.schema["state"].dataType.simpleString() == "bigint"
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)
