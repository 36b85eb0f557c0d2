"""A row-at-a-time model of batch validation, used only as an independent check of the Spark plans.

It walks each batch's rows in row_no order with Python sets, exactly as the rules read, so it has none
of the rounds, joins or chunking of the distributed version.
"""

from __future__ import annotations

import re
from collections import defaultdict

TABLE_ORDER = ["customers", "devices", "accounts", "transactions", "auth_logs"]
DATA_COLUMNS = {
    "customers": ["customer_id", "national_id", "name", "address", "contact", "username", "password_hash"],
    "devices": ["device_id", "customer_id", "device_type", "device_info", "is_verified", "last_used"],
    "accounts": ["account_id", "customer_id", "account_type", "balance", "currency", "status"],
    "transactions": ["transaction_id", "from_account_id", "to_account_id", "device_id", "txn_type", "amount", "ts"],
    "auth_logs": ["auth_id", "customer_id", "device_id", "auth_method", "auth_status", "ts"],
}
REQUIRED = {
    "customers": ["customer_id", "national_id"],
    "devices": ["device_id", "customer_id"],
    "accounts": ["account_id", "customer_id"],
    "transactions": ["transaction_id", "from_account_id", "to_account_id", "device_id"],
    "auth_logs": ["auth_id", "customer_id", "device_id"],
}
FKS = {
    "devices": [("customer_id", "customers")],
    "accounts": [("customer_id", "customers")],
    "transactions": [("from_account_id", "accounts"), ("to_account_id", "accounts"), ("device_id", "devices")],
    "auth_logs": [("customer_id", "customers"), ("device_id", "devices")],
}
PK = {"customers": "customer_id", "devices": "device_id", "accounts": "account_id",
      "transactions": "transaction_id", "auth_logs": "auth_id"}
TWELVE = re.compile(r"\d{12}")


def strip(v):
    return v.strip() if isinstance(v, str) else v


def validate(landing: dict[str, list[dict]], stored_keys: dict[str, set], stored_nids: set, stored_parents=False,
             keep_first_copy=False):
    """landing: table -> list of row dicts (with batch_id, row_no). Returns {(table, batch, row): (verdict,
    rule, column_name, value)}."""
    out = {}
    by_batch = defaultdict(lambda: defaultdict(list))
    for table, rows in landing.items():
        for r in rows:
            r = dict(r)
            if table == "customers":
                r["national_id"] = strip(r["national_id"])
            by_batch[r["batch_id"]][table].append(r)
    for batch, tables in by_batch.items():
        accepted = {t: set() for t in TABLE_ORDER}
        loaded = {t: False for t in TABLE_ORDER}
        verdict = {}
        for table in TABLE_ORDER:
            rows = sorted(tables.get(table, []), key=lambda r: r["row_no"])
            seen_a, seen_b, holders = set(), set(), set()
            for r in rows:
                rule = col = val = None
                for f in REQUIRED[table]:
                    v = r[f]
                    if v is None or v == 0 or (isinstance(v, str) and v == ""):
                        rule, col = "missing", f
                        break
                if rule is None and table == "customers" and not TWELVE.fullmatch(r["national_id"]):
                    rule, col, val = "format", "national_id", r["national_id"]
                if rule is None:
                    loaded[table] = True
                    if table == "customers":
                        if r["customer_id"] in seen_a:
                            rule, col, val = "duplicate", "customer_id", str(r["customer_id"])
                        elif r["national_id"] in seen_b:
                            rule, col, val = "duplicate", "national_id", r["national_id"]
                        else:
                            seen_a.add(r["customer_id"])
                            seen_b.add(r["national_id"])
                            accepted[table].add(r["customer_id"])
                    else:
                        pk = r[PK[table]]
                        if pk in holders:
                            rule, col, val = "duplicate", PK[table], str(pk)
                        else:
                            for fk, parent in FKS[table]:
                                if stored_parents and r[fk] in stored_keys[parent]:
                                    continue
                                if not loaded[parent]:
                                    rule, col, val = "parent_not_loaded", fk, str(r[fk])
                                    break
                                if r[fk] not in accepted[parent]:
                                    rule, col, val = "foreign_key", fk, str(r[fk])
                                    break
                            if rule is None:
                                holders.add(pk)
                                accepted[table].add(pk)
                if rule is None:
                    if table == "customers" and r["customer_id"] in stored_keys["customers"]:
                        rule, col, val = "exists", "customer_id", str(r["customer_id"])
                    elif table == "customers" and r["national_id"] in stored_nids:
                        rule, col, val = "exists", "national_id", r["national_id"]
                    elif table != "customers" and r[PK[table]] in stored_keys[table]:
                        rule, col, val = "exists", PK[table], str(r[PK[table]])
                verdict[(table, r["row_no"])] = (rule, col, val, tuple(r[c] for c in DATA_COLUMNS[table]))
            # Rows are matched by value: a copy of a rejected row is removed with it.
            rejected_values = {v[3] for (t, _), v in verdict.items() if t == table and v[0] is not None}
            for r in rows:
                rule, col, val, values = verdict[(table, r["row_no"])]
                if rule is not None:
                    kind = "rejected"
                elif values in rejected_values and not keep_first_copy:
                    kind = "copy_of_rejected"
                else:
                    kind = "clean"
                out[(table, batch, r["row_no"])] = (kind, rule, col, val)
    return out
