"""Values of the wrong JSON type are read as null, and their rows are kept. The rows are made up for the test."""

import os
from decimal import Decimal

from ledgerlens.sources.json_batch import read_array_table

ROWS = """[
  {"TransactionID": 7, "FromAccountID": "77", "TxnType": "PAYMENT", "Amount": 12.50, "Timestamp": "2026-03-02T08:00:00"},
  {"TransactionID": 8, "FromAccountID": 78, "TxnType": 12, "Amount": "3", "Extra": {"note": 1}, "Timestamp": 5}
]"""


def test_mistyped_values_are_null(spark, scratch):
    os.makedirs(f"{scratch}/1")
    with open(f"{scratch}/1/transactions.json", "w") as file:
        file.write(ROWS)
    rows = read_array_table(spark, scratch, "transactions").orderBy("row_no").collect()
    found = [(r.row_no, r.transaction_id, r.from_account_id, r.txn_type, r.amount, r.ts is None, r.batch_id) for r in rows]
    assert found == [(0, 7, None, "PAYMENT", Decimal("12.50"), False, 1), (1, 8, 78, None, None, True, 1)]
