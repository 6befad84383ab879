"""DuckDB SQL stating what each staging operator returns, over the raw tables.

Used by the tests as an independent statement of the staging rules.
"""

STAGED_ACCOUNTS = """
SELECT account_id, account_name, industry, country, signup_date, referral_source,
       plan_tier AS signup_plan_tier, seats AS signup_seats, is_trial,
       churn_flag AS has_ever_churned
FROM accounts
"""

STAGED_SUBSCRIPTIONS = """
SELECT subscription_id, account_id, start_date, end_date, plan_tier, seats,
       mrr_amount, arr_amount, is_trial, upgrade_flag, downgrade_flag, churn_flag,
       billing_frequency, auto_renew_flag,
       CASE WHEN is_trial THEN CAST(0 AS DECIMAL(18,2)) ELSE mrr_amount END AS revenue_mrr_amount
FROM subscriptions
"""

STAGED_FEATURE_USAGE = """
SELECT md5(coalesce(CAST(usage_id AS VARCHAR), '<null>') || '-' ||
           coalesce(CAST(subscription_id AS VARCHAR), '<null>') || '-' ||
           coalesce(strftime(usage_date, '%Y-%m-%d'), '<null>') || '-' ||
           coalesce(CAST(feature_name AS VARCHAR), '<null>') || '-' ||
           coalesce(CAST(usage_count AS VARCHAR), '<null>')) AS usage_pk,
       usage_id, subscription_id, usage_date, feature_name, usage_count,
       usage_duration_secs, error_count, is_beta_feature
FROM feature_usage
"""

STAGED_SUPPORT_TICKETS = """
SELECT ticket_id, account_id, submitted_at, closed_at, resolution_time_hours, priority,
       first_response_time_minutes, satisfaction_score, escalation_flag,
       closed_at IS NOT NULL AS is_resolved
FROM support_tickets
"""

STAGED_CHURN_EVENTS = """
SELECT churn_event_id, account_id, churn_date, reason_code, refund_amount_usd,
       preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation,
       nullif(trim(feedback_text, ' ' || chr(160)), '') AS feedback_text
FROM churn_events
"""
