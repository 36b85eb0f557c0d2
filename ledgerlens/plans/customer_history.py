"""Every version of a customer's details, kept beside the store as batches are loaded.

The daily job rejects stored customers that are sent again, so changed details never reach the store. Here such a
row becomes the customer's next version. A version is written once and never changed: its end is the next one's
start, found when the history is read. A batch counts once, so a rerun adds no version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.quality import prepare
from ledgerlens.plans.load import run_batches
from ledgerlens.schemas import CUSTOMERS
from ledgerlens.session import work_dir
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_landing_table

TABLE = "customer_versions"
DETAILS = ("name", "address", "contact", "username", "password_hash")
COLUMNS = (*CUSTOMERS.names, "from_batch")


def _versions(store: Store) -> DataFrame:
    """The versions written so far."""
    attempts = {attempt for (_, table), attempt in store.appends().items() if table == TABLE}
    schema = ", ".join([f"{c.name} {c.dtype.simpleString()}" for c in CUSTOMERS.columns] + ["from_batch int"])
    if not attempts:
        return store.spark.createDataFrame([], schema)
    rows = store.spark.read.schema(schema + ", attempt string").parquet(f"{store.root}/tables/{TABLE}")
    return rows.filter(F.col("attempt").isin(sorted(attempts))).drop("attempt")


def update_customer_history(store: Store, landing: DataFrame) -> list[int]:
    """Add the versions that newly loaded batches bring; `landing` holds their customers as they arrived. Returns the batches.

    A batch updates a customer by its last row with the customer's id and national id. Rows that match only one of them
    change nothing.
    """
    done = {batch for batch, table in store.appends() if table == TABLE}
    todo = sorted(set(store.commits()) - done)
    started = bool(done)
    if started and not todo:
        return []
    loaded = store.appended(CUSTOMERS, keep_batch=True)
    new = [] if loaded is None else [loaded.filter(F.col("batch_id").isin(todo)).withColumnRenamed("batch_id", "from_batch")]
    if not started:
        new.insert(0, store.base()["customers"].withColumn("from_batch", F.lit(None).cast("int")))
    first = new[0]
    for part in new[1:]:
        first = first.unionByName(part)
    old = _versions(store)
    newest = F.max_by(F.struct(*COLUMNS), F.coalesce("from_batch", F.lit(-(2 ** 31))))
    known = old.groupBy(F.col("customer_id").alias("id")).agg(newest.alias("v")).select("v.*").unionByName(first)
    keys = known.select("customer_id", "national_id", F.col("from_batch").alias("since"))
    sent = (prepare(landing.filter(F.col("batch_id").isin(todo)), CUSTOMERS).join(keys, ["customer_id", "national_id"])
            .filter(F.col("since").isNull() | (F.col("batch_id") > F.col("since")))
            .groupBy("customer_id", "national_id", F.col("batch_id").alias("from_batch"))
            .agg(F.max_by(F.struct(*DETAILS), "row_no").alias("d")).select("customer_id", "national_id", "d.*", "from_batch"))
    events = known.withColumn("update", F.lit(False)).unionByName(sent.withColumn("update", F.lit(True)))
    # a customer has one row a batch at most
    by_time = Window.partitionBy("customer_id").orderBy(F.col("update"), "from_batch")
    before = F.lag(F.struct(*DETAILS)).over(by_time)
    changed = events.withColumn("same", F.struct(*DETAILS).eqNullSafe(before)).filter("update AND NOT same").select(*COLUMNS)
    attempt = store.new_attempt()
    first.select(*COLUMNS).unionByName(changed).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{store.root}/tables/{TABLE}")
    store.commit_append(attempt, [None, *todo] if not started else todo, TABLE)
    return todo


def customer_versions(store: Store) -> DataFrame:
    """The history: each customer's versions numbered from 1, with the batches they hold from and to."""
    by_time = Window.partitionBy("customer_id").orderBy(F.col("from_batch").asc_nulls_first())
    return _versions(store).select("customer_id", F.row_number().over(by_time).alias("version"), "national_id", *DETAILS, "from_batch",
                                   F.lead("from_batch").over(by_time).alias("to_batch"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch, then keep every version of every customer's details."""
    store = Store(spark, work_dir(spark, "store"), base_dir=data_dir)
    run_batches(spark, data_dir, store)
    update_customer_history(store, read_landing_table(spark, data_dir, "customers"))
    return customer_versions(store)
