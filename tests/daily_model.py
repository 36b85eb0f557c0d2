"""A row-at-a-time model of the daily job, used only as an independent check of the Spark plans.

Batches are taken one after another: validated, audited, loaded, and added to plain Python sets and dicts
that stand for the store.
"""

from __future__ import annotations

from collections import defaultdict

import validation_model as vm

LIMITS = {"customers": {"national_id": 20, "name": 100, "address": 255, "contact": 50, "username": 50, "password_hash": 255},
          "devices": {"device_type": 50, "device_info": 255}, "accounts": {"account_type": 50, "currency": 3, "status": 20},
          "transactions": {"txn_type": 20}, "auth_logs": {"auth_method": 20, "auth_status": 10}}


class Store:
    def __init__(self, stored):
        self.keys = {t: {r[vm.PK[t]] for r in stored[t]} for t in vm.TABLE_ORDER}
        self.national_ids = {r["national_id"] for r in stored["customers"]}
        self.owners, self.verified, self.sent = {}, {}, defaultdict(int)
        for table in ("accounts", "devices", "transactions"):
            for row in stored[table]:
                self.remember(table, row)

    def remember(self, table, row):
        if table == "customers":
            self.national_ids.add(row["national_id"].strip())
        elif table == "accounts":
            self.owners[row["account_id"]] = row["customer_id"]
        elif table == "devices":
            self.verified[row["device_id"]] = bool(row["is_verified"])
        elif table == "transactions" and row["ts"] is not None:
            self.sent[row["from_account_id"], row["ts"].date()] += row["amount"] or 0

    def day_total(self, customer, day):
        return sum(v for (account, d), v in self.sent.items() if d == day and self.owners.get(account) == customer)


def audit(clean, store, aware):
    """(row_no, alert type) of every alert, in order."""
    owners = {a: c for a, c in store.owners.items() if c} if aware else {}
    owners |= {r["account_id"]: r["customer_id"] for r in clean["accounts"]}
    methods = {(r["customer_id"], r["device_id"]): r["auth_method"] for r in clean["auth_logs"]
               if r["auth_status"] == "SUCCESS" and r["auth_method"]}
    flags = {r["device_id"]: bool(r["is_verified"]) for r in clean["devices"]}
    rows = [(r, owners.get(r["from_account_id"])) for r in clean["transactions"]]
    rows = [(r, c, methods.get((c, r["device_id"]), "PASSWORD"), r["amount"] or 0) for r, c in rows if c]
    limited, running, strong = set(), defaultdict(int), set()
    if aware:
        for r, c, method, amount in sorted((x for x in rows if x[0]["ts"]), key=lambda x: (x[0]["ts"], x[0]["row_no"])):
            day = r["ts"].date()
            running[c, day] += amount
            strong |= {(c, day)} if method in ("BIOMETRIC", "OTP") else set()
            if (c, day) not in strong and running[c, day] + store.day_total(c, day) > 20_000_000:
                limited.add(r["row_no"])
    else:
        for r, c, method, amount in rows:
            strong |= {c} if method in ("BIOMETRIC", "OTP") else set()
            before = store.sent.get((r["from_account_id"], r["ts"].date()), 0) if r["ts"] else 0
            alert = running[c] + amount + before > 20_000_000 and c not in strong
            limited |= {r["row_no"]} if alert else set()
            running[c] += amount if alert else 2 * amount
    for r, c, method, amount in rows:
        if amount > 10_000_000 and method != "BIOMETRIC":
            yield r["row_no"], "HIGH_VALUE_NO_STRONG_AUTH"
        if not (flags.get(r["device_id"]) or store.verified.get(r["device_id"])):
            yield r["row_no"], "UNVERIFIED_DEVICE"
        if r["row_no"] in limited:
            yield r["row_no"], "DAILY_LIMIT_NO_STRONG_AUTH"


def run(landing, stored, aware=False):
    """Returns {(batch, table): (rows_in, rows_clean, rows_loaded)} and the withheld rows as
    (batch, table, row_no, alert_type, reason)."""
    store, counts, withheld = Store(stored), {}, set()
    for batch in sorted({r["batch_id"] for rows in landing.values() for r in rows}):
        today = {t: sorted((r for r in landing[t] if r["batch_id"] == batch), key=lambda r: r["row_no"]) for t in vm.TABLE_ORDER}
        verdicts = vm.validate(today, store.keys, store.national_ids, aware, aware)
        clean = {t: [r for r in today[t] if verdicts[t, batch, r["row_no"]][0] == "clean"] for t in vm.TABLE_ORDER}
        alerts = list(audit(clean, store, aware))
        kept_keys = {t: {r[vm.PK[t]] for r in clean[t]} for t in vm.TABLE_ORDER}
        loaded = {t: [] for t in vm.TABLE_ORDER}
        loaded_keys = {t: set() for t in vm.TABLE_ORDER}
        for table in vm.TABLE_ORDER:
            for r in clean[table]:
                too_long = aware and any(r[c] and len(vm.strip(r[c]) if c == "national_id" else r[c]) > n for c, n in LIMITS[table].items())
                missing = [(p, r[fk]) for fk, p in vm.FKS.get(table, []) if r[fk] not in store.keys[p] | loaded_keys[p]]
                if too_long or any(key not in kept_keys[p] for p, key in missing):
                    withheld.add((batch, table, r["row_no"], "", "violation"))
                elif missing:
                    withheld.add((batch, table, r["row_no"], "", "orphan"))
                else:
                    loaded[table].append(r)
                    loaded_keys[table].add(r[vm.PK[table]])
            counts[batch, table] = len(today[table]), len(clean[table]), len(loaded[table])
        in_store = {r["row_no"] for r in loaded["transactions"]}
        withheld |= {(batch, "risk_alerts", row, kind, "orphan") for row, kind in alerts if row not in in_store}
        counts[batch, "risk_alerts"] = len(alerts), len(alerts), sum(row in in_store for row, _ in alerts)
        for table in vm.TABLE_ORDER:
            store.keys[table] |= loaded_keys[table]
            for r in loaded[table]:
                store.remember(table, r)
    return counts, withheld
