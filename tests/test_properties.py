"""Properties on random inputs: the two-key deduplication and rule 3 equal their sequential definitions,
whatever the partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import quality, risk
from ledgerlens.plans import audit, validate
from ledgerlens.sources.workspace import Workspace

# Few distinct keys, so rows collide often and form chains.
ROWS = st.lists(st.tuples(st.integers(1, 2), st.integers(1, 6), st.integers(1, 6)), min_size=1, max_size=40)


def sequential(rows):
    """Accept a row unless an earlier accepted row of its batch holds either key."""
    accepted = set()
    held = {}
    for row_no, (batch, a, b) in enumerate(rows):
        taken_a, taken_b = held.setdefault(batch, (set(), set()))
        if a in taken_a or b in taken_b:
            continue
        taken_a.add(a)
        taken_b.add(b)
        accepted.add((batch, row_no))
    return accepted


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_two_key_dedupe_matches_sequential(spark, rows):
    df = spark.createDataFrame([(batch, i, a, f"n{b}") for i, (batch, a, b) in enumerate(rows)],
                               "batch_id int, row_no long, customer_id long, national_id string")
    want = sequential([(batch, a, f"n{b}") for batch, a, b in rows])
    ws = Workspace(spark, purpose="test-props")
    for partitions in ("1", "5"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        out = quality.dedupe_two_keys(df, "customer_id", "national_id", ws).filter("__accepted")
        assert {(r.batch_id, r.row_no) for r in out.collect()} == want
    spark.conf.set("spark.sql.shuffle.partitions", "8")


RULE3_ROWS = st.lists(st.tuples(st.integers(1, 3), st.integers(-30, 30), st.integers(0, 25), st.booleans()),
                      min_size=1, max_size=30)


def running_model(rows, limit=20):
    """Rule 3 as the monitor computes it, row by row in order, per customer."""
    running, seen_strong, out = {}, {}, {}
    for row_no, (customer, amount, stored, strong_here) in enumerate(rows):
        seen_strong[customer] = seen_strong.get(customer, False) or strong_here
        s = running.get(customer, 0)
        total = s + amount + stored
        if total > limit and not seen_strong[customer]:
            out[row_no] = total
            running[customer] = s + amount
        else:
            running[customer] = s + 2 * amount
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=RULE3_ROWS)
def test_running_limit_matches_sequential(spark, rows):
    seen = {}
    data = []
    for i, (customer, amount, stored, strong_here) in enumerate(rows):
        seen[customer] = seen.get(customer, False) or strong_here
        data.append((1, i, 100 + i, customer, 55, 9, Decimal(amount), dt.datetime(2026, 3, 2), "PASSWORD", True,
                     Decimal(stored), seen[customer]))
    df = spark.createDataFrame(data, "batch_id int, row_no long, transaction_id long, customer_id long, "
                                     "from_account_id long, device_id long, amount decimal(15,2), "
                                     "ts timestamp_ntz, auth_method string, is_verified boolean, "
                                     "stored_total decimal(25,2), strong boolean")
    rules = risk.RiskRules(daily_limit=Decimal(20))
    want = {k: Decimal(v) for k, v in running_model(rows).items()}
    for chunk_rows in (1, 4, 1000):
        found = risk.running_limit_totals(df.repartition(3), rules, chunk_rows=chunk_rows).collect()
        assert {r.row_no: r.total for r in found} == want


def test_alerts_and_verdicts_do_not_depend_on_partitions(spark, small_dir):
    results = []
    for partitions in ("2", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        alerts = sorted(tuple(r) for r in audit.risk_alerts(spark, small_dir).collect())
        verdicts = sorted(tuple(r) for r in validate.run_checks(spark, small_dir).checked.decisions["transactions"]
                          .select("batch_id", "row_no", "verdict", "rule", "column_name").collect())
        results.append((alerts, verdicts))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
