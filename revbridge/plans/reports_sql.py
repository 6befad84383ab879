"""DuckDB SQL stating what report jobs return, for the default window."""

CHURN_REASON_MONTHLY = """
SELECT CAST(date_trunc('month', churn_date) AS DATE) AS month_date, reason_code,
       CAST(COUNT(*) AS BIGINT) AS event_count,
       CAST(COUNT(DISTINCT account_id) AS BIGINT) AS account_count,
       CAST(COALESCE(SUM(refund_amount_usd), 0) AS DECIMAL(38,2)) AS total_refund_usd,
       CAST(SUM(CASE WHEN nullif(trim(feedback_text, ' ' || chr(160)), '') IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS events_with_feedback
FROM churn_events WHERE churn_date IS NOT NULL
GROUP BY 1, 2
"""

FEATURE_ADOPTION_MONTHLY = """
SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS month_date, u.feature_name,
  CAST(COUNT(DISTINCT s.account_id) AS BIGINT) AS adopting_accounts,
  CAST(COALESCE(SUM(u.usage_count), 0) AS BIGINT) AS usage_events,
  CAST(COALESCE(SUM(u.error_count), 0) AS BIGINT) AS error_count,
  COALESCE(BOOL_OR(u.is_beta_feature), false) AS beta
FROM feature_usage u JOIN subscriptions s ON s.subscription_id = u.subscription_id
WHERE u.usage_date IS NOT NULL AND u.feature_name IS NOT NULL
GROUP BY 1, 2
"""

LATE_USAGE_ARRIVALS = """
WITH d AS (
  SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month_date, usage_count,
         epoch_us(loaded_at) - epoch_us(CAST(usage_date AS TIMESTAMP)) AS delay
  FROM feature_usage WHERE usage_date IS NOT NULL
)
SELECT month_date, CAST(COUNT(*) AS BIGINT) AS total_rows,
  CAST(SUM(CASE WHEN delay > 172800000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(COALESCE(SUM(CASE WHEN delay > 172800000000 THEN usage_count END), 0) AS BIGINT) AS late_usage_events,
  MAX(delay) / 86400000000.0 AS max_delay_days
FROM d GROUP BY month_date
"""

USAGE_ID_COLLISIONS = """
SELECT usage_id, CAST(COUNT(*) AS BIGINT) AS row_count,
  CAST(COUNT(DISTINCT (subscription_id, usage_date, feature_name, usage_count)) AS BIGINT) AS distinct_events,
  COUNT(DISTINCT (subscription_id, usage_date, feature_name, usage_count)) > 1 AS is_collision,
  CAST(COUNT(*) - COUNT(DISTINCT (subscription_id, usage_date, feature_name, usage_count, usage_duration_secs,
                                  error_count, is_beta_feature, loaded_at)) AS BIGINT) AS identical_copies
FROM feature_usage WHERE usage_id IS NOT NULL
GROUP BY usage_id HAVING COUNT(*) >= 2
"""

USAGE_OUTSIDE_SUBSCRIPTION = """
SELECT u.usage_id, u.subscription_id, u.usage_date, u.usage_count,
  CASE WHEN EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = u.subscription_id)
       THEN 'outside_period' ELSE 'unknown_subscription' END AS issue
FROM feature_usage u
WHERE u.usage_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscriptions s
                  WHERE s.subscription_id = u.subscription_id AND s.start_date IS NOT NULL
                    AND s.start_date <= u.usage_date AND (s.end_date IS NULL OR u.usage_date <= s.end_date))
"""

TICKET_MONTHLY_SERVICE = """
SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS submitted_month, priority,
  CAST(COUNT(*) AS BIGINT) AS ticket_count,
  CAST(SUM(CASE WHEN closed_at IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS resolved_count,
  CAST(SUM(CASE WHEN escalation_flag THEN 1 ELSE 0 END) AS BIGINT) AS escalated_count,
  AVG(resolution_time_hours) AS avg_resolution_time_hours,
  AVG(first_response_time_minutes) AS avg_first_response_minutes,
  AVG(satisfaction_score) AS avg_satisfaction_score
FROM support_tickets GROUP BY 1, 2
"""

TICKET_RESOLUTION_MISMATCH = """
WITH t AS (
  SELECT ticket_id, submitted_at, closed_at, resolution_time_hours,
         (epoch_us(closed_at) - epoch_us(submitted_at)) / 3600000000.0 AS computed_hours
  FROM support_tickets WHERE closed_at IS NOT NULL
)
SELECT *, CASE WHEN closed_at < submitted_at THEN 'closed_before_submitted'
               WHEN resolution_time_hours IS NULL THEN 'missing_hours'
               ELSE 'hours_differ' END AS issue
FROM t
WHERE closed_at < submitted_at OR resolution_time_hours IS NULL
   OR abs(resolution_time_hours - computed_hours) > 0.1
"""

SUBSCRIPTION_RENEWAL_CHAINS = """
WITH RECURSIVE rows_ AS (
  SELECT row_number() OVER () AS rid, subscription_id, account_id, start_date,
         CASE WHEN end_date IS NULL THEN NULL WHEN end_date < start_date THEN start_date ELSE end_date END AS cover_end
  FROM subscriptions WHERE account_id IS NOT NULL AND start_date IS NOT NULL
),
links AS (
  SELECT a.rid AS src, b.rid AS dst
  FROM rows_ a JOIN rows_ b ON a.account_id = b.account_id
   AND (a.cover_end IS NULL OR b.start_date <= a.cover_end + 1)
   AND (b.cover_end IS NULL OR a.start_date <= b.cover_end + 1)
),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
),
component AS (SELECT src AS rid, MIN(dst) AS comp FROM reach GROUP BY src),
info AS (
  SELECT c.comp, MIN(r.subscription_id) AS chain_id, MIN(r.start_date) AS chain_start,
         CASE WHEN BOOL_OR(r.cover_end IS NULL) THEN NULL ELSE MAX(r.cover_end) END AS chain_end,
         COUNT(*) AS chain_size
  FROM rows_ r JOIN component c ON c.rid = r.rid GROUP BY c.comp
)
SELECT r.subscription_id, r.account_id, i.chain_id, i.chain_start, i.chain_end, CAST(i.chain_size AS BIGINT) AS chain_size
FROM rows_ r JOIN component c ON c.rid = r.rid JOIN info i ON i.comp = c.comp
"""

TRIAL_CONVERSION = """
WITH t AS (
  SELECT s.subscription_id, s.account_id, s.start_date AS trial_start,
         (SELECT MIN(p.start_date) FROM subscriptions p
          WHERE p.account_id = s.account_id AND (p.is_trial = false OR p.is_trial IS NULL)
            AND p.mrr_amount > 0 AND p.start_date >= s.start_date) AS first_paid_start
  FROM subscriptions s
  WHERE s.is_trial AND s.account_id IS NOT NULL AND s.start_date IS NOT NULL
)
SELECT subscription_id, account_id, trial_start, first_paid_start IS NOT NULL AS converted, first_paid_start,
       CAST(first_paid_start - trial_start AS INTEGER) AS days_to_convert
FROM t
"""

SUBSCRIPTION_INTERVAL_ANOMALIES = """
SELECT subscription_id, account_id, 'null_start' AS anomaly FROM subscriptions WHERE start_date IS NULL
UNION ALL SELECT subscription_id, account_id, 'end_before_start' FROM subscriptions WHERE end_date < start_date
UNION ALL SELECT subscription_id, account_id, 'null_amount' FROM subscriptions WHERE mrr_amount IS NULL
UNION ALL SELECT subscription_id, account_id, 'negative_amount' FROM subscriptions WHERE mrr_amount < 0
UNION ALL SELECT subscription_id, account_id, 'paid_trial' FROM subscriptions WHERE is_trial AND mrr_amount > 0
UNION ALL SELECT subscription_id, account_id, 'unknown_account' FROM subscriptions s
  WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id)
UNION ALL SELECT subscription_id, account_id, 'null_account' FROM subscriptions WHERE account_id IS NULL
"""

ARR_MRR_MISMATCH = """
SELECT subscription_id, mrr_amount, arr_amount, CAST(arr_amount - 12 * mrr_amount AS DECIMAL(38,2)) AS difference,
       billing_frequency
FROM subscriptions
WHERE mrr_amount IS NOT NULL AND arr_amount IS NOT NULL AND arr_amount <> 12 * mrr_amount
"""

WINDOW_BOUNDS_FROM_DATA = """
SELECT CAST(date_trunc('month', MIN(signup_date)) AS DATE) AS start_month, DATE '2025-01-01' AS end_month
FROM accounts
"""

SOURCE_FRESHNESS_CHECK = """
WITH l AS (
  SELECT 'accounts' AS table_name, 'signup_date' AS load_field, CAST(MAX(signup_date) AS TIMESTAMP) AS latest_loaded
  FROM accounts
  UNION ALL SELECT 'feature_usage', 'loaded_at', MAX(loaded_at) FROM feature_usage
  UNION ALL SELECT 'support_tickets', 'submitted_at', MAX(submitted_at) FROM support_tickets
)
SELECT table_name, load_field, latest_loaded,
       (epoch_us(TIMESTAMP '2025-02-01 00:00:00') - epoch_us(latest_loaded)) / 3600000000.0 AS age_hours
FROM l
"""
