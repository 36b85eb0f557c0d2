"""Building blocks against plain computations: JSON Lines round trip, chunked running sums, quantiles."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import fixed_chunks, prefix_sum
from ledgerlens.operators.reports import exact_quantiles
from ledgerlens.plans.files import sink_json_tables
from ledgerlens.sources.json_batch import array_file_status, read_array_table, read_lines_table, write_lines
from ledgerlens.sources.tables import read_landing


def test_json_lines_round_trip_keeps_nulls_and_copies(spark, odd_dir):
    landing = spark.read.parquet(f"{odd_dir}/landing_transactions.parquet")
    back = sink_json_tables(spark, odd_dir).select(*landing.columns)
    assert back.exceptAll(landing).count() == 0 and landing.exceptAll(back).count() == 0


def test_prefix_sum_matches_cumulative_sum(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.randint(-5, 9)) for g in range(3) for i in rng.sample(range(1000), 120)]
    df = spark.createDataFrame(rows, "g int, pos long, v long")
    for width in (1, 7, 64, 5000):
        out = prefix_sum(df, ["g"], ["pos"], F.col("v"), "run", inclusive=True, chunk=fixed_chunks("pos", width))
        got = {(r.g, r.pos): r.run for r in out.collect()}
        for g in range(3):
            total = 0
            for _, pos, v in sorted(r for r in rows if r[0] == g):
                total += v
                assert got[(g, pos)] == total


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = random.Random(5)
    rows = [("a" if i % 3 else "b", float(rng.choice(range(50)))) for i in range(500)]
    df = spark.createDataFrame(rows, "t string, x double")
    out = {r.t: r for r in exact_quantiles(df, "t", "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
    for t in ("a", "b"):
        xs = np.array([x for k, x in rows if k == t])
        assert out[t].n == len(xs)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert abs(out[t][name] - float(np.quantile(xs, p))) < 1e-9


def test_rows_without_order_key_or_group_are_numbered_too(spark):
    from ledgerlens.operators.ordering import position

    rows = [(1, None, "a"), (1, None, "b"), (1, 70000, "c"), (1, 5, "d"), (None, 3, "e"), (None, None, "f")]
    df = spark.createDataFrame(rows, "g int, k long, name string")
    got = {r.name: r.n for r in position(df, ["g"], ["k", "name"], "n").collect()}
    assert got == {"a": 1, "b": 2, "d": 3, "c": 4, "f": 1, "e": 2}


def test_json_lines_have_a_folder_for_every_batch_and_table(spark, small_dir, scratch):
    batch = read_landing(spark, small_dir)
    ids = sorted(r.batch_id for r in batch["transactions"].select("batch_id").distinct().collect())
    batch["devices"] = batch["devices"].filter(F.col("batch_id") != ids[0])
    paths = write_lines(batch, f"{scratch}/lines")
    for path in paths.values():
        assert {f"batch_id={b}" for b in ids} <= set(os.listdir(path))
    assert read_lines_table(spark, f"{scratch}/lines", "devices").count() == batch["devices"].count()


def test_a_table_without_any_file_is_reported_missing(spark, scratch):
    os.makedirs(f"{scratch}/7")
    with open(f"{scratch}/7/customers.json", "w") as f:
        f.write('[{"CustomerID": 1}, {"CustomerID": 2}]')
    status = {r.table_name: (r.status, r.n_rows) for r in array_file_status(spark, scratch).collect()}
    assert status.pop("customers") == ("ok", 2)
    assert len(status) == 4 and set(status.values()) == {("missing", 0)}
    assert read_array_table(spark, scratch, "transactions").count() == 0
