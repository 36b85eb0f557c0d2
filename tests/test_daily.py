"""The daily job: one run over several batches equals running them one by one; reruns and restarts
after a stop change nothing."""

import os
import shutil

import pytest

from ledgerlens.plans import load
from ledgerlens.schemas import STORED_TABLES
from ledgerlens.sources.tables import table_files
from ledgerlens.sources.workspace import inputs_digest

BATCHES = [1, 2, 3, 4]


def _contents(store):
    snap = store.snapshot()
    base = store.base()
    out = {}
    for spec in STORED_TABLES:
        added = snap[spec.name].exceptAll(base[spec.name])
        out[spec.name] = sorted(tuple(r) for r in added.collect())
    return out


def _counts(spark, store):
    return sorted(tuple(r) for r in load.batch_counts(spark, store).collect())


def test_a_table_delivered_again_is_told_apart(spark, small_dir, scratch):
    shutil.copy(f"{small_dir}/landing_devices.parquet", scratch)
    before = table_files(spark, scratch, ["landing_devices"])
    os.utime(f"{scratch}/landing_devices.parquet", (1, 1))
    after = table_files(spark, scratch, ["landing_devices"])
    assert len(after) == 1 and inputs_digest(spark, before) != inputs_digest(spark, after)
    assert inputs_digest(spark, after) == inputs_digest(spark, table_files(spark, scratch, ["landing_devices"]))
