"""Reference SQL for the report jobs (DuckDB dialect), over tables registered under their own names."""

TABLE_COUNTS_SQL = """
SELECT 'stored_customers' AS table_name, COUNT(*) AS n_rows FROM stored_customers
UNION ALL SELECT 'stored_devices', COUNT(*) FROM stored_devices
UNION ALL SELECT 'stored_accounts', COUNT(*) FROM stored_accounts
UNION ALL SELECT 'stored_transactions', COUNT(*) FROM stored_transactions
UNION ALL SELECT 'stored_auth_logs', COUNT(*) FROM stored_auth_logs
UNION ALL SELECT 'stored_alerts', COUNT(*) FROM stored_alerts
"""

DEVICES_PER_CUSTOMER_SQL = """
SELECT n_devices, COUNT(*) AS n_customers
FROM (SELECT customer_id, COUNT(*) AS n_devices FROM stored_devices WHERE customer_id IS NOT NULL GROUP BY 1) c
GROUP BY n_devices
"""

DEVICE_VERIFICATION_COUNTS_SQL = """
SELECT CASE WHEN is_verified THEN 'Verified' ELSE 'Not Verified' END AS status, COUNT(*) AS n_devices,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM stored_devices WHERE is_verified IS NOT NULL GROUP BY 1
"""

ACCOUNT_TYPE_COUNTS_SQL = """
SELECT account_type, COUNT(*) AS n_accounts, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM stored_accounts WHERE account_type IS NOT NULL GROUP BY 1
"""

BALANCE_BOX_STATS_SQL = """
WITH v AS (SELECT account_type, CAST(balance AS DOUBLE) AS b FROM stored_accounts
           WHERE account_type IS NOT NULL AND balance IS NOT NULL),
q AS (SELECT account_type, COUNT(*) AS n, MIN(b) AS mn, MAX(b) AS mx,
             quantile_cont(b, 0.25) AS q1, quantile_cont(b, 0.5) AS median, quantile_cont(b, 0.75) AS q3
      FROM v GROUP BY 1)
SELECT q.account_type, q.n, q.mn AS min, q.q1, q.median, q.q3, q.mx AS max,
       MIN(CASE WHEN v.b >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.b END) AS lower_whisker,
       MAX(CASE WHEN v.b <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.b END) AS upper_whisker,
       COUNT(CASE WHEN v.b < q.q1 - 1.5 * (q.q3 - q.q1) OR v.b > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END)
           AS n_outliers
FROM q JOIN v ON v.account_type = q.account_type
GROUP BY q.account_type, q.n, q.mn, q.q1, q.median, q.q3, q.mx
"""

AMOUNT_HISTOGRAM_SQL = """
WITH a AS (SELECT CAST(amount * 100 AS BIGINT) AS c FROM stored_transactions WHERE amount IS NOT NULL),
s AS (SELECT MIN(c) AS lo, MAX(c) AS hi FROM a),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE LEAST(30, (30 * (a.c - s.lo)) // (s.hi - s.lo) + 1) END AS bin
      FROM a, s)
SELECT CAST(g.bin AS INTEGER) AS bin,
       s.lo / 100.0 + (g.bin - 1) * ((s.hi - s.lo) / 100.0 / 30.0) AS bin_lo,
       s.lo / 100.0 + g.bin * ((s.hi - s.lo) / 100.0 / 30.0) AS bin_hi,
       (SELECT COUNT(*) FROM b WHERE b.bin = g.bin) AS n
FROM range(1, 31) g(bin), s
WHERE s.lo IS NOT NULL
"""

DAILY_TRANSACTION_TREND_SQL = """
SELECT CAST(ts AS DATE) AS txn_date, COUNT(amount) AS n_transactions,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(25, 2)) AS total_amount
FROM stored_transactions WHERE ts IS NOT NULL GROUP BY 1
"""

AUTH_METHOD_COUNTS_SQL = """
SELECT auth_method, COUNT(*) AS n_logins FROM stored_auth_logs WHERE auth_method IS NOT NULL GROUP BY 1
"""

AUTH_SUCCESS_RATE_SQL = """
WITH c AS (SELECT COUNT(*) AS n_logins, COUNT(CASE WHEN auth_status = 'SUCCESS' THEN 1 END) AS n_success
           FROM stored_auth_logs),
r AS (SELECT *, CASE WHEN n_logins = 0 THEN 0.0 ELSE 100.0 * n_success / n_logins END AS rate FROM c)
SELECT n_logins, n_success, rate,
       CASE WHEN rate < 50 THEN 'low' WHEN rate < 80 THEN 'medium' ELSE 'high' END AS band,
       rate >= 90 AS meets_target
FROM r
"""

ORDERED_VALUE_COUNTS_SQL = """
SELECT auth_method, n_logins, row_number() OVER (ORDER BY n_logins DESC, auth_method) AS position
FROM (SELECT auth_method, COUNT(*) AS n_logins FROM stored_auth_logs WHERE auth_method IS NOT NULL GROUP BY 1) c
"""

CUSTOMER_ALERT_SUMMARY_SQL = """
SELECT customer_id, COUNT(*) AS n_alerts,
       COUNT(CASE WHEN alert_type = 'HIGH_VALUE_NO_STRONG_AUTH' THEN 1 END) AS n_high_value,
       COUNT(CASE WHEN alert_type = 'UNVERIFIED_DEVICE' THEN 1 END) AS n_unverified_device,
       COUNT(CASE WHEN alert_type = 'DAILY_LIMIT_NO_STRONG_AUTH' THEN 1 END) AS n_daily_limit,
       MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at
FROM stored_alerts WHERE customer_id IS NOT NULL GROUP BY 1
"""

ALERTS_BY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS alert_date, alert_type, COUNT(*) AS n_alerts,
       COUNT(CASE WHEN alert_level = 'HIGH' THEN 1 END) AS n_high_level
FROM stored_alerts WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

STORED_DAILY_LIMIT_BREACHES_SQL = """
SELECT a.customer_id, CAST(t.ts AS DATE) AS txn_date, CAST(SUM(t.amount) AS DECIMAL(25, 2)) AS total_amount,
       COUNT(*) AS n_transactions
FROM stored_transactions t JOIN stored_accounts a ON a.account_id = t.from_account_id
WHERE t.ts IS NOT NULL AND a.customer_id IS NOT NULL
GROUP BY 1, 2 HAVING SUM(t.amount) > 20000000
"""

SCAN_STORED_ACCOUNTS_SQL = "SELECT * FROM stored_accounts"

LANDING_DAILY_TREND_SQL = """
SELECT CAST(ts AS DATE) AS txn_date, COUNT(amount) AS n_transactions,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(25, 2)) AS total_amount
FROM landing_transactions WHERE ts IS NOT NULL GROUP BY 1
"""

LANDING_AUTH_SUCCESS_RATE_SQL = """
WITH c AS (SELECT batch_id, COUNT(*) AS n_logins, COUNT(CASE WHEN auth_status = 'SUCCESS' THEN 1 END) AS n_success
           FROM landing_auth_logs GROUP BY batch_id),
r AS (SELECT *, 100.0 * n_success / n_logins AS rate FROM c)
SELECT batch_id, n_logins, n_success, rate,
       CASE WHEN rate < 50 THEN 'low' WHEN rate < 80 THEN 'medium' ELSE 'high' END AS band,
       rate >= 90 AS meets_target
FROM r
"""

CONFORM_TRANSACTIONS_SQL = """
SELECT transaction_id, from_account_id, to_account_id, device_id, txn_type, amount, ts FROM landing_transactions
"""

DEVICE_DEFAULTS_SQL = "SELECT batch_id, row_no, COALESCE(is_verified, FALSE) AS is_verified FROM landing_devices"

LANDING_TRANSACTIONS_SQL = """
SELECT transaction_id, from_account_id, to_account_id, device_id, txn_type, amount, ts, batch_id, row_no
FROM landing_transactions
"""
