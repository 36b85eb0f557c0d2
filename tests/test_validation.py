"""Validation: hand-worked cases, and the Spark plan against a row-at-a-time model on the odd tables."""

import validation_model
from ledgerlens.operators import quality
from ledgerlens.schemas import BATCH_TABLES, TABLES, landing_schema
from ledgerlens.sources.tables import empty_store, read_landing, read_store
from ledgerlens.sources.workspace import Workspace


def _batch(spark, rows_by_table):
    out = {}
    for spec in BATCH_TABLES:
        rows = rows_by_table.get(spec.name, [])
        full = [tuple(r.get(c) for c in spec.names) + (r.get("batch_id", 1), r["row_no"]) for r in rows]
        out[spec.name] = spark.createDataFrame(full, landing_schema(spec))
    return out


def _store(spark, **tables):
    store = empty_store(spark)
    for name, rows in tables.items():
        spec = TABLES[name]
        store[name] = spark.createDataFrame([tuple(r.get(c) for c in spec.names) for r in rows], spec.schema)
    return store


def _verdicts(checked):
    rows = quality.verdict_rows(checked).collect()
    return {(r.table_name, r.row_no): (r.verdict, r.rule, r.column_name, r.value) for r in rows}


CUSTOMERS_A = [
    dict(row_no=0, customer_id=1, national_id="000000000001"),
    dict(row_no=1, customer_id=2, national_id="000000000001"),
    dict(row_no=2, customer_id=2, national_id="000000000002"),
    dict(row_no=3, customer_id=1, national_id="000000000003"),
    dict(row_no=4, customer_id=3, national_id=" 000000000003\t"),
    dict(row_no=5, customer_id=0, national_id="000000000004"),
    dict(row_no=6, customer_id=4, national_id="  "),
    dict(row_no=7, customer_id=5, national_id="12345"),
    dict(row_no=8, customer_id=6, national_id="000000000006", name="Six"),
    dict(row_no=9, customer_id=6, national_id="000000000006", name="Six"),
]

DEVICES_B = [
    dict(row_no=0, device_id=10, customer_id=99),
    dict(row_no=1, device_id=10, customer_id=1),
    dict(row_no=2, device_id=10, customer_id=98),
    dict(row_no=3, device_id=11, customer_id=None),
    dict(row_no=4, device_id=12, customer_id=6),
    dict(row_no=5, device_id=13, customer_id=5),
]


def test_customer_and_device_cases(spark):
    batch = _batch(spark, {"customers": CUSTOMERS_A, "devices": DEVICES_B})
    store = _store(spark)
    checked = quality.validate(batch, store, Workspace(spark, purpose="test"))
    v = _verdicts(checked)
    assert v[("customers", 0)][0] == "clean"
    assert v[("customers", 1)] == ("rejected", "duplicate", "national_id", "000000000001")
    assert v[("customers", 2)][0] == "clean"
    assert v[("customers", 3)] == ("rejected", "duplicate", "customer_id", "1")
    assert v[("customers", 4)][0] == "clean"
    assert v[("customers", 5)][:3] == ("rejected", "missing", "customer_id")
    assert v[("customers", 6)][:3] == ("rejected", "missing", "national_id")
    assert v[("customers", 7)] == ("rejected", "format", "national_id", "12345")
    # Row 8 is accepted but removed with its rejected copy (row 9).
    assert v[("customers", 8)][0] == "copy_of_rejected"
    assert v[("customers", 9)] == ("rejected", "duplicate", "customer_id", "6")
    assert sum(1 for k, x in v.items() if k[0] == "customers" and x[0] == "clean") == 3
    clean_nids = {r.national_id for r in quality.clean_rows(checked, "customers").collect()}
    assert "000000000003" in clean_nids
    assert v[("devices", 0)] == ("rejected", "foreign_key", "customer_id", "99")
    assert v[("devices", 1)][0] == "clean"
    assert v[("devices", 2)] == ("rejected", "duplicate", "device_id", "10")
    assert v[("devices", 3)][:3] == ("rejected", "missing", "customer_id")
    assert v[("devices", 4)][0] == "clean"
    assert v[("devices", 5)] == ("rejected", "foreign_key", "customer_id", "5")
    stored_fk = quality.stored_foreign_key_issues(checked).collect()
    assert {(r.table_name, r.column_name, r.value, r.row_no) for r in stored_fk} == {
        ("devices", "customer_id", 99, 0), ("devices", "customer_id", 5, 5)}


def test_store_cases(spark):
    batch = _batch(spark, {"customers": CUSTOMERS_A, "devices": DEVICES_B})
    store = _store(spark, customers=[dict(customer_id=1, national_id="000000000002"),
                                     dict(customer_id=99, national_id="990000000000")],
                   devices=[dict(device_id=10, customer_id=1)])
    checked = quality.validate(batch, store, Workspace(spark, purpose="test"))
    v = _verdicts(checked)
    # One stored customer matches row 0 by id and row 2 by national id: both are rejected.
    assert v[("customers", 0)] == ("rejected", "exists", "customer_id", "1")
    assert v[("customers", 2)] == ("rejected", "exists", "national_id", "000000000002")
    assert v[("devices", 1)] == ("rejected", "exists", "device_id", "10")
    # A stored parent never rescues a row rejected on its foreign key.
    assert v[("devices", 0)][1] == "foreign_key"
    stored_fk = quality.stored_foreign_key_issues(checked).collect()
    assert {(r.value, r.row_no) for r in stored_fk} == {(5, 5)}
    issues = quality.issue_log(checked, quality.stored_foreign_key_issues(checked)).collect()
    messages = {(r.table_name, r.row_no, r.rule): r.message for r in issues}
    assert messages[("customers", 0, "exists")] == "CustomerID exists in database table Customer: 1"
    assert messages[("customers", 2, "exists")] == "NationalID exists in database table Customer: 000000000002"
    assert messages[("customers", 5, "missing")] == "NULL/missing CustomerID in customers"
    assert messages[("customers", 7, "format")] == "Invalid NationalID format: 12345"
    assert messages[("customers", 1, "duplicate")] == "Duplicate NationalID: 000000000001"
    assert messages[("devices", 0, "foreign_key")] == "Invalid foreign key CustomerID: 99 not found in Customer"
    assert messages[("devices", 5, "foreign_key_not_stored")] == "Foreign key CustomerID not found in DB: Customer"
    assert messages[("devices", 1, "exists")] == "DeviceID exists in database table Device: 10"


def test_parent_not_loaded_and_transaction_keys(spark):
    batch = _batch(spark, {
        "accounts": [dict(row_no=0, account_id=100, customer_id=1)],
        "transactions": [dict(row_no=0, transaction_id=7, from_account_id=100, to_account_id=101, device_id=5)],
    })
    checked = quality.validate(batch, _store(spark), Workspace(spark, purpose="test"))
    v = _verdicts(checked)
    assert v[("accounts", 0)] == ("rejected", "parent_not_loaded", "customer_id", "1")
    assert v[("transactions", 0)] == ("rejected", "foreign_key", "from_account_id", "100")
    issues = quality.issue_log(checked, quality.stored_foreign_key_issues(checked)).collect()
    msgs = {(r.table_name, r.rule): r.message for r in issues}
    assert msgs[("accounts", "parent_not_loaded")] == (
        "Foreign key reference field CustomerID not yet loaded when processing CustomerID")
    assert msgs[("transactions", "foreign_key")] == "Invalid foreign key FromAccountID: 100 not found in Account"


def test_two_key_chain(spark):
    # Made-up rows whose keys chain: each decision depends on the one before.
    rows = [dict(row_no=i, customer_id=c, national_id=f"{n:012d}") for i, (c, n) in enumerate(
        [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 4)])]
    checked = quality.validate(_batch(spark, {"customers": rows}), _store(spark), Workspace(spark, purpose="test"))
    v = _verdicts(checked)
    assert [v[("customers", i)][0] for i in range(7)] == [
        "clean", "rejected", "clean", "rejected", "clean", "rejected", "clean"]


def _landing_rows(spark, data_dir):
    batch = read_landing(spark, data_dir)
    return {name: [r.asDict() for r in df.collect()] for name, df in batch.items()}


def test_matches_row_model_on_odd_tables(spark, odd_dir):
    landing = _landing_rows(spark, odd_dir)
    store = read_store(spark, odd_dir)
    stored_keys = {s.name: {r[0] for r in store[s.name].select(s.pk).collect()} for s in BATCH_TABLES}
    stored_nids = {r[0] for r in store["customers"].select("national_id").collect()}
    want = validation_model.validate(landing, stored_keys, stored_nids)
    checked = quality.validate(read_landing(spark, odd_dir), store, Workspace(spark, purpose="test"))
    got = {(r.table_name, r.batch_id, r.row_no): (r.verdict, r.rule, r.column_name, r.value)
           for r in quality.verdict_rows(checked).collect()}
    assert set(got) == set(want)
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff, diff[:5]
    kinds = {v[0] for v in got.values()}
    assert kinds == {"clean", "rejected", "copy_of_rejected"}
