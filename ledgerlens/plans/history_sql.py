"""Reference SQL of the jobs over the history."""

DEVICE_USES = """
uses AS (
  SELECT device_id, customer_id, ts, 1 AS login, 0 AS txn FROM stored_auth_logs
  UNION ALL SELECT device_id, customer_id, ts, 1, 0 FROM archived_auth_logs
  UNION ALL SELECT t.device_id, a.customer_id, t.ts, 0, 1
  FROM (SELECT * FROM stored_transactions UNION ALL SELECT * FROM archived_transactions) t JOIN stored_accounts a ON t.from_account_id = a.account_id),
used AS (
  SELECT device_id, customer_id, sum(login)::BIGINT AS n_logins, sum(txn)::BIGINT AS n_transactions, min(ts) AS first_used, max(ts) AS last_used
  FROM uses WHERE device_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
"""

DEVICE_SHARING_SQL = f"""
WITH {DEVICE_USES}
SELECT device_id, u.customer_id, n_customers, n_logins, n_transactions, coalesce(d.customer_id = u.customer_id, false) AS is_owner, first_used, u.last_used
FROM (SELECT *, count(*) OVER (PARTITION BY device_id) AS n_customers FROM used) u LEFT JOIN stored_devices d USING (device_id)
WHERE n_customers > 1
"""

LINKED_CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE {DEVICE_USES},
linking AS (SELECT device_id FROM used GROUP BY 1 HAVING count(*) BETWEEN 2 AND 20),
pairs AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM used a JOIN used b USING (device_id) SEMI JOIN linking USING (device_id)),
reached AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a),
grouped AS (SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY 1),
sizes AS (SELECT group_id, count(*) AS group_size FROM grouped GROUP BY 1),
named AS (SELECT group_id, count(*) AS group_alerts FROM grouped JOIN stored_alerts USING (customer_id) GROUP BY 1)
SELECT customer_id, group_id, group_size, coalesce(group_alerts, 0) AS group_alerts
FROM grouped JOIN sizes USING (group_id) LEFT JOIN named USING (group_id)
"""

REAUDIT_HISTORY_SQL = """
WITH owned AS (
  SELECT t.transaction_id, a.customer_id, t.device_id, coalesce(t.amount, 0) AS amount, t.ts, coalesce(d.is_verified, false) AS verified
  FROM stored_transactions t JOIN stored_accounts a ON t.from_account_id = a.account_id AND a.customer_id <> 0
  LEFT JOIN stored_devices d ON t.device_id = d.device_id),
methods AS (
  SELECT transaction_id, arg_max(auth_method, (l.ts, l.auth_id)) AS auth_method
  FROM owned o JOIN stored_auth_logs l ON l.customer_id = o.customer_id AND l.device_id = o.device_id AND l.ts <= o.ts
  WHERE auth_status = 'SUCCESS' AND auth_method <> '' GROUP BY 1),
rows AS (SELECT o.*, coalesce(auth_method, 'PASSWORD') AS method FROM owned o LEFT JOIN methods USING (transaction_id)),
days AS (
  SELECT *, sum(amount) OVER w AS total, bool_or(method IN ('BIOMETRIC', 'OTP')) OVER w AS strong FROM rows WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id, ts::DATE ORDER BY ts, transaction_id ROWS UNBOUNDED PRECEDING)),
now AS (
  SELECT transaction_id, 'HIGH_VALUE_NO_STRONG_AUTH' AS alert_type FROM rows WHERE amount > 10000000 AND method <> 'BIOMETRIC'
  UNION ALL SELECT transaction_id, 'UNVERIFIED_DEVICE' FROM rows WHERE NOT verified
  UNION ALL SELECT transaction_id, 'DAILY_LIMIT_NO_STRONG_AUTH' FROM days WHERE total > 20000000 AND NOT strong),
before AS (SELECT DISTINCT transaction_id, alert_type FROM stored_alerts WHERE transaction_id IS NOT NULL)
SELECT coalesce(n.transaction_id, b.transaction_id) AS transaction_id, coalesce(n.alert_type, b.alert_type) AS alert_type,
       CASE WHEN b.transaction_id IS NULL THEN 'missed' WHEN n.transaction_id IS NULL THEN 'unfounded' ELSE 'confirmed' END AS status
FROM now n FULL JOIN before b ON n.transaction_id = b.transaction_id AND n.alert_type = b.alert_type
"""

CUSTOMER_RISK_PROFILE_SQL = """
WITH sent AS (SELECT a.customer_id, t.transaction_id, t.amount FROM stored_transactions t JOIN stored_accounts a ON t.from_account_id = a.account_id),
volume AS (SELECT customer_id, count(*) AS n, sum(amount) AS total FROM sent GROUP BY 1),
raised AS (
  SELECT customer_id, count(*) AS n, count(*) FILTER (alert_type = 'HIGH_VALUE_NO_STRONG_AUTH') AS h,
         count(*) FILTER (alert_type = 'UNVERIFIED_DEVICE') AS u, count(*) FILTER (alert_type = 'DAILY_LIMIT_NO_STRONG_AUTH') AS d
  FROM stored_alerts GROUP BY 1),
alerted AS (SELECT customer_id, sum(amount) AS total FROM sent SEMI JOIN stored_alerts USING (customer_id, transaction_id) GROUP BY 1),
profile AS (
  SELECT c.customer_id, coalesce(v.n, 0) AS n_transactions, coalesce(v.total, 0)::DECIMAL(25,2) AS total_amount, coalesce(r.n, 0) AS n_alerts,
         coalesce(h, 0) AS n_high_value, coalesce(u, 0) AS n_unverified_device, coalesce(d, 0) AS n_daily_limit,
         coalesce(a.total, 0)::DECIMAL(25,2) AS alerted_amount, CASE WHEN v.n > 0 THEN coalesce(r.n, 0)::DOUBLE / v.n END AS alert_rate
  FROM stored_customers c LEFT JOIN volume v USING (customer_id) LEFT JOIN raised r USING (customer_id) LEFT JOIN alerted a USING (customer_id))
SELECT *, rank() OVER (ORDER BY n_alerts DESC, alerted_amount DESC) AS review_rank FROM profile
"""
