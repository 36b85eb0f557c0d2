"""Reference SQL for the audit jobs, written independently of the DataFrame code.

Each constant is one standalone query over tables registered under their own names (landing_*,
stored_*), in a dialect DuckDB and most SQL engines accept. The tests run them and compare the results
with the Spark jobs. Row order is expressed with window functions and rule 3's recurrence with a
recursive query, so these are deliberately direct rather than fast.
"""

ENRICHED_CTE = """
WITH owners AS (
    SELECT batch_id, account_id, customer_id AS owner
    FROM (SELECT batch_id, account_id, customer_id,
                 row_number() OVER (PARTITION BY batch_id, account_id ORDER BY row_no DESC) AS rn
          FROM landing_accounts WHERE account_id IS NOT NULL) a
    WHERE rn = 1
),
owned AS (
    SELECT t.batch_id, t.row_no, t.transaction_id, o.owner AS customer_id, t.from_account_id, t.device_id,
           t.amount, t.ts
    FROM landing_transactions t
    JOIN owners o ON o.batch_id = t.batch_id AND o.account_id = t.from_account_id
    WHERE o.owner IS NOT NULL AND o.owner <> 0
),
methods AS (
    SELECT batch_id, customer_id, device_id, auth_method
    FROM (SELECT batch_id, customer_id, device_id, auth_method,
                 row_number() OVER (PARTITION BY batch_id, customer_id, device_id ORDER BY row_no DESC) AS rn
          FROM landing_auth_logs
          WHERE auth_status = 'SUCCESS' AND customer_id IS NOT NULL AND customer_id <> 0
            AND device_id IS NOT NULL AND device_id <> 0 AND auth_method IS NOT NULL AND auth_method <> '') m
    WHERE rn = 1
),
batch_devices AS (
    SELECT batch_id, device_id, is_verified
    FROM (SELECT batch_id, device_id, is_verified,
                 row_number() OVER (PARTITION BY batch_id, device_id ORDER BY row_no DESC) AS rn
          FROM landing_devices WHERE device_id IS NOT NULL) d
    WHERE rn = 1
),
history AS (
    SELECT from_account_id, CAST(ts AS DATE) AS d, SUM(amount) AS total
    FROM stored_transactions WHERE from_account_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY from_account_id, CAST(ts AS DATE)
),
looked_up AS (
    SELECT o.batch_id, o.row_no, o.transaction_id, o.customer_id, o.from_account_id, o.device_id,
           COALESCE(o.amount, 0) AS amount, o.ts,
           COALESCE(m.auth_method, 'PASSWORD') AS auth_method,
           COALESCE(bd.is_verified, FALSE) OR COALESCE(sd.is_verified, FALSE) AS is_verified,
           CAST(COALESCE(h.total, 0) AS DECIMAL(25, 2)) AS stored_total
    FROM owned o
    LEFT JOIN methods m ON m.batch_id = o.batch_id AND m.customer_id = o.customer_id AND m.device_id = o.device_id
    LEFT JOIN batch_devices bd ON bd.batch_id = o.batch_id AND bd.device_id = o.device_id
    LEFT JOIN stored_devices sd ON sd.device_id = o.device_id
    LEFT JOIN history h ON h.from_account_id = o.from_account_id AND h.d = CAST(o.ts AS DATE)
),
enriched AS (
    SELECT *,
           bool_or(auth_method IN ('BIOMETRIC', 'OTP')) OVER (
               PARTITION BY batch_id, customer_id ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS strong
    FROM looked_up
)
"""

RUNNING_LIMIT_CTE = ENRICHED_CTE.replace("WITH owners AS", "WITH RECURSIVE owners AS", 1) + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, customer_id ORDER BY row_no) AS k FROM enriched
),
walk AS (
    SELECT batch_id, customer_id, k, row_no, transaction_id,
           CAST(amount + stored_total AS DECIMAL(38, 2)) AS total,
           (amount + stored_total > 20000000 AND NOT strong) AS alert,
           CAST(CASE WHEN amount + stored_total > 20000000 AND NOT strong THEN amount ELSE 2 * amount END
                AS DECIMAL(38, 2)) AS s_after
    FROM ranked WHERE k = 1
    UNION ALL
    SELECT r.batch_id, r.customer_id, r.k, r.row_no, r.transaction_id,
           CAST(w.s_after + r.amount + r.stored_total AS DECIMAL(38, 2)),
           (w.s_after + r.amount + r.stored_total > 20000000 AND NOT r.strong),
           CAST(CASE WHEN w.s_after + r.amount + r.stored_total > 20000000 AND NOT r.strong
                     THEN w.s_after + r.amount ELSE w.s_after + 2 * r.amount END AS DECIMAL(38, 2))
    FROM walk w
    JOIN ranked r ON r.batch_id = w.batch_id AND r.customer_id = w.customer_id AND r.k = w.k + 1
),
limit_alerts AS (
    SELECT batch_id, row_no, customer_id, transaction_id, CAST(total AS DECIMAL(25, 2)) AS total
    FROM walk WHERE alert
)
"""

SUCCESSFUL_AUTHS_SQL = """
SELECT batch_id, row_no, customer_id, device_id, auth_method FROM landing_auth_logs
WHERE auth_status = 'SUCCESS' AND customer_id IS NOT NULL AND customer_id <> 0
  AND device_id IS NOT NULL AND device_id <> 0 AND auth_method IS NOT NULL AND auth_method <> ''
"""

LAST_AUTH_METHOD_SQL = ENRICHED_CTE + "SELECT batch_id, customer_id, device_id, auth_method FROM methods"

ACCOUNT_OWNERS_SQL = ENRICHED_CTE + "SELECT batch_id, account_id, owner AS customer_id FROM owners"

TXN_OWNER_SQL = ENRICHED_CTE + "SELECT batch_id, row_no, customer_id FROM owned"

TXN_AUTH_METHOD_SQL = ENRICHED_CTE + "SELECT batch_id, row_no, auth_method FROM enriched"

TXN_DEVICE_STATUS_SQL = ENRICHED_CTE + "SELECT batch_id, row_no, is_verified FROM enriched"

TXN_STORED_DAILY_TOTAL_SQL = ENRICHED_CTE + "SELECT batch_id, row_no, stored_total FROM enriched"

STRONG_AUTH_SEEN_SQL = ENRICHED_CTE + "SELECT batch_id, row_no, customer_id, strong FROM enriched"

ENRICHED_TRANSACTIONS_SQL = ENRICHED_CTE + """
SELECT batch_id, row_no, transaction_id, customer_id, device_id, CAST(amount AS DECIMAL(15, 2)) AS amount, ts,
       auth_method, is_verified, stored_total, strong
FROM enriched
"""

ACCOUNT_DAILY_TOTALS_SQL = """
SELECT from_account_id, CAST(ts AS DATE) AS txn_date,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(25, 2)) AS total_amount, COUNT(*) AS n_transactions
FROM stored_transactions WHERE from_account_id IS NOT NULL AND ts IS NOT NULL
GROUP BY from_account_id, CAST(ts AS DATE)
"""

HIGH_VALUE_ALERTS_SQL = ENRICHED_CTE + """
SELECT batch_id, row_no, customer_id, transaction_id, 'HIGH_VALUE_NO_STRONG_AUTH' AS alert_type,
       'HIGH' AS alert_level,
       'Transaction ' || format('{:,.0f}', CAST(amount AS DOUBLE)) || ' VND without strong auth' AS description
FROM enriched WHERE amount > 10000000 AND auth_method <> 'BIOMETRIC'
"""

UNVERIFIED_DEVICE_ALERTS_SQL = ENRICHED_CTE + """
SELECT batch_id, row_no, customer_id, transaction_id, 'UNVERIFIED_DEVICE' AS alert_type, 'MEDIUM' AS alert_level,
       'Transaction from unverified device' AS description
FROM enriched WHERE NOT is_verified
"""

RUNNING_LIMIT_ALERTS_SQL = RUNNING_LIMIT_CTE + """
SELECT batch_id, row_no, customer_id, transaction_id, 'DAILY_LIMIT_NO_STRONG_AUTH' AS alert_type,
       'HIGH' AS alert_level,
       'Daily total ' || format('{:,.0f}', CAST(total AS DOUBLE)) || ' VND without strong auth' AS description,
       total
FROM limit_alerts
"""

DAILY_LIMIT_ALERTS_SQL = ENRICHED_CTE + """,
owner_history AS (
    SELECT a.customer_id, CAST(t.ts AS DATE) AS d, SUM(t.amount) AS total
    FROM stored_transactions t JOIN stored_accounts a ON a.account_id = t.from_account_id
    WHERE t.ts IS NOT NULL AND a.customer_id IS NOT NULL
    GROUP BY a.customer_id, CAST(t.ts AS DATE)
),
daily AS (
    SELECT e.*,
           SUM(e.amount) OVER w + COALESCE(oh.total, 0) AS p,
           bool_or(e.auth_method IN ('BIOMETRIC', 'OTP')) OVER w AS strong_day
    FROM enriched e
    LEFT JOIN owner_history oh ON oh.customer_id = e.customer_id AND oh.d = CAST(e.ts AS DATE)
    WHERE e.ts IS NOT NULL
    WINDOW w AS (PARTITION BY e.batch_id, e.customer_id, CAST(e.ts AS DATE) ORDER BY e.ts, e.row_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT batch_id, row_no, customer_id, transaction_id, 'DAILY_LIMIT_NO_STRONG_AUTH' AS alert_type,
       'HIGH' AS alert_level,
       'Daily total ' || format('{:,.0f}', CAST(p AS DOUBLE)) || ' VND without strong auth' AS description,
       CAST(p AS DECIMAL(25, 2)) AS total
FROM daily WHERE p > 20000000 AND NOT strong_day
"""

RISK_ALERTS_CTE = RUNNING_LIMIT_CTE + """,
flagged AS (
    SELECT e.*, l.total AS r3_total,
           (e.amount > 10000000 AND e.auth_method <> 'BIOMETRIC') AS r1,
           (NOT e.is_verified) AS r2,
           (l.row_no IS NOT NULL) AS r3
    FROM enriched e LEFT JOIN limit_alerts l ON l.batch_id = e.batch_id AND l.row_no = e.row_no
),
all_alerts AS (
    SELECT batch_id, row_no, customer_id, transaction_id, 1 AS rule, 'HIGH_VALUE_NO_STRONG_AUTH' AS alert_type,
           'HIGH' AS alert_level,
           'Transaction ' || format('{:,.0f}', CAST(amount AS DOUBLE)) || ' VND without strong auth' AS description
    FROM flagged WHERE r1
    UNION ALL
    SELECT batch_id, row_no, customer_id, transaction_id, 2, 'UNVERIFIED_DEVICE', 'MEDIUM',
           'Transaction from unverified device'
    FROM flagged WHERE r2
    UNION ALL
    SELECT batch_id, row_no, customer_id, transaction_id, 3, 'DAILY_LIMIT_NO_STRONG_AUTH', 'HIGH',
           'Daily total ' || format('{:,.0f}', CAST(r3_total AS DOUBLE)) || ' VND without strong auth'
    FROM flagged WHERE r3
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY row_no, rule) AS alert_seq FROM all_alerts
)
"""

RISK_ALERTS_SQL = RISK_ALERTS_CTE + """
SELECT batch_id, row_no, customer_id, transaction_id, alert_type, alert_level, description,
       CAST(alert_seq AS BIGINT) AS alert_seq, TIMESTAMP '2026-03-16 00:00:00' AS created_at
FROM numbered
"""

AUDIT_BATCH_SQL = RISK_ALERTS_CTE + """
SELECT batch_id, row_no, alert_type, customer_id, transaction_id, alert_level, description,
       TIMESTAMP '2026-03-16 00:00:00' AS created_at
FROM numbered
"""

ASSIGN_ALERT_IDS_SQL = RISK_ALERTS_CTE + """
SELECT batch_id, row_no, alert_type,
       CAST((SELECT COALESCE(MAX(alert_id), 0) FROM stored_alerts)
            + row_number() OVER (ORDER BY batch_id, alert_seq) AS BIGINT) AS alert_id
FROM numbered
"""

RISK_VIOLATION_COUNT_SQL = RISK_ALERTS_CTE + """
SELECT b.batch_id, CAST(COUNT(n.alert_type) AS BIGINT) AS n_alerts
FROM (SELECT DISTINCT batch_id FROM landing_transactions) b
LEFT JOIN numbered n ON n.batch_id = b.batch_id
GROUP BY b.batch_id
"""

ALERT_DESCRIPTIONS_SQL = """
SELECT batch_id, row_no,
       'Transaction ' || format('{:,.0f}', CAST(amount AS DOUBLE)) || ' VND without strong auth' AS description
FROM landing_transactions WHERE amount IS NOT NULL
"""

TXN_DATE_SQL = "SELECT batch_id, row_no, CAST(ts AS DATE) AS txn_date FROM landing_transactions"

ISO_TIMESTAMPS_SQL = """
SELECT batch_id, row_no,
       CASE WHEN ts IS NULL THEN NULL
            WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') END AS ts_text,
       ts AS ts_back
FROM landing_transactions
"""
