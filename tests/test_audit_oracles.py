"""The audit jobs against independent reference SQL, on the small tables and on the odd ones."""

import pytest

from ledgerlens.plans import audit, audit_sql

from oracle import assert_same, connect

CASES = [
    (audit.successful_auths, audit_sql.SUCCESSFUL_AUTHS_SQL),
    (audit.last_auth_method, audit_sql.LAST_AUTH_METHOD_SQL),
    (audit.last_value_per_key, audit_sql.ACCOUNT_OWNERS_SQL),
    (audit.txn_owner, audit_sql.TXN_OWNER_SQL),
    (audit.txn_auth_method, audit_sql.TXN_AUTH_METHOD_SQL),
    (audit.txn_device_status, audit_sql.TXN_DEVICE_STATUS_SQL),
    (audit.txn_stored_daily_total, audit_sql.TXN_STORED_DAILY_TOTAL_SQL),
    (audit.account_daily_totals, audit_sql.ACCOUNT_DAILY_TOTALS_SQL),
    (audit.strong_auth_seen, audit_sql.STRONG_AUTH_SEEN_SQL),
    (audit.enrich_transactions, audit_sql.ENRICHED_TRANSACTIONS_SQL),
    (audit.risk_high_value, audit_sql.HIGH_VALUE_ALERTS_SQL),
    (audit.risk_unverified_device, audit_sql.UNVERIFIED_DEVICE_ALERTS_SQL),
    (audit.risk_running_limit, audit_sql.RUNNING_LIMIT_ALERTS_SQL),
    (audit.risk_daily_limit, audit_sql.DAILY_LIMIT_ALERTS_SQL),
    (audit.risk_alerts, audit_sql.RISK_ALERTS_SQL),
    (audit.assign_alert_ids, audit_sql.ASSIGN_ALERT_IDS_SQL),
    (audit.risk_violation_count, audit_sql.RISK_VIOLATION_COUNT_SQL),
    (audit.alert_descriptions, audit_sql.ALERT_DESCRIPTIONS_SQL),
    (audit.txn_date_of, audit_sql.TXN_DATE_SQL),
    (audit.iso_timestamps, audit_sql.ISO_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_audit_job_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    n = assert_same(job(spark, data_dir), connect(data_dir), sql, label=job.__name__)
    assert n > 0
