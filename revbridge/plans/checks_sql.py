"""DuckDB SQL stating what each ``dq_*`` check job reports, for the default window."""

DUPLICATE_KEYS = """
WITH usage_pk AS (
  SELECT md5(coalesce(usage_id, '<null>') || '-' || coalesce(subscription_id, '<null>') || '-' ||
             coalesce(strftime(usage_date, '%Y-%m-%d'), '<null>') || '-' ||
             coalesce(feature_name, '<null>') || '-' || coalesce(CAST(usage_count AS VARCHAR), '<null>'))
           AS usage_pk
  FROM feature_usage
)
SELECT 'accounts' AS dataset_name, 'account_id' AS column_name, account_id AS key_value, COUNT(*) AS occurrences
FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'subscriptions', 'subscription_id', subscription_id, COUNT(*)
FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'feature_usage', 'usage_id', usage_id, COUNT(*)
FROM feature_usage WHERE usage_id IS NOT NULL GROUP BY usage_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'support_tickets', 'ticket_id', ticket_id, COUNT(*)
FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'churn_events', 'churn_event_id', churn_event_id, COUNT(*)
FROM churn_events WHERE churn_event_id IS NOT NULL GROUP BY churn_event_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_feature_usage', 'usage_pk', usage_pk, COUNT(*)
FROM usage_pk GROUP BY usage_pk HAVING COUNT(*) > 1
"""

NULL_KEYS = """
SELECT 'accounts' AS table_name, 'account_id' AS column_name, account_id AS row_key FROM accounts WHERE account_id IS NULL
UNION ALL SELECT 'subscriptions', 'subscription_id', subscription_id FROM subscriptions WHERE subscription_id IS NULL
UNION ALL SELECT 'subscriptions', 'account_id', subscription_id FROM subscriptions WHERE account_id IS NULL
UNION ALL SELECT 'feature_usage', 'usage_id', usage_id FROM feature_usage WHERE usage_id IS NULL
UNION ALL SELECT 'feature_usage', 'subscription_id', usage_id FROM feature_usage WHERE subscription_id IS NULL
UNION ALL SELECT 'support_tickets', 'ticket_id', ticket_id FROM support_tickets WHERE ticket_id IS NULL
UNION ALL SELECT 'support_tickets', 'account_id', ticket_id FROM support_tickets WHERE account_id IS NULL
UNION ALL SELECT 'churn_events', 'churn_event_id', churn_event_id FROM churn_events WHERE churn_event_id IS NULL
UNION ALL SELECT 'churn_events', 'account_id', churn_event_id FROM churn_events WHERE account_id IS NULL
"""

ORPHAN_ROWS = """
SELECT 'subscriptions' AS child_table, 'account_id' AS child_column, s.subscription_id AS row_key,
       s.account_id AS missing_value
FROM subscriptions s
WHERE s.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id)
UNION ALL
SELECT 'feature_usage', 'subscription_id', u.usage_id, u.subscription_id
FROM feature_usage u
WHERE u.subscription_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = u.subscription_id)
UNION ALL
SELECT 'support_tickets', 'account_id', t.ticket_id, t.account_id
FROM support_tickets t
WHERE t.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
UNION ALL
SELECT 'churn_events', 'account_id', c.churn_event_id, c.account_id
FROM churn_events c
WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)
"""

UNACCEPTED_VALUES = """
SELECT 'accounts' AS table_name, 'plan_tier' AS column_name, plan_tier AS bad_value, COUNT(*) AS occurrences
FROM accounts WHERE plan_tier IS NOT NULL AND plan_tier NOT IN ('Basic', 'Pro', 'Enterprise') GROUP BY plan_tier
UNION ALL
SELECT 'subscriptions', 'billing_frequency', billing_frequency, COUNT(*)
FROM subscriptions WHERE billing_frequency IS NOT NULL AND billing_frequency NOT IN ('monthly', 'annual')
GROUP BY billing_frequency
UNION ALL
SELECT 'support_tickets', 'priority', priority, COUNT(*)
FROM support_tickets WHERE priority IS NOT NULL AND priority NOT IN ('low', 'medium', 'high', 'urgent')
GROUP BY priority
"""
