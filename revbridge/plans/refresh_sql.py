"""DuckDB SQL stating what the refresh, dedupe and quarantine jobs return."""

DEDUPLICATED_USAGE = "SELECT DISTINCT * FROM feature_usage"

QUARANTINED_ROWS = """
SELECT 'accounts' AS table_name, account_id AS row_key, 'account_id:not_null' AS reason
FROM accounts WHERE account_id IS NULL
UNION ALL SELECT 'accounts', account_id, 'plan_tier:accepted_values' FROM accounts
  WHERE plan_tier IS NOT NULL AND plan_tier NOT IN ('Basic', 'Pro', 'Enterprise')
UNION ALL SELECT 'subscriptions', subscription_id, 'subscription_id:not_null' FROM subscriptions
  WHERE subscription_id IS NULL
UNION ALL SELECT 'subscriptions', subscription_id, 'account_id:not_null' FROM subscriptions WHERE account_id IS NULL
UNION ALL SELECT 'subscriptions', subscription_id, 'account_id:relationship' FROM subscriptions s
  WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id)
UNION ALL SELECT 'subscriptions', subscription_id, 'mrr_amount:range' FROM subscriptions WHERE mrr_amount < 0
UNION ALL SELECT 'subscriptions', subscription_id, 'billing_frequency:accepted_values' FROM subscriptions
  WHERE billing_frequency IS NOT NULL AND billing_frequency NOT IN ('monthly', 'annual')
UNION ALL SELECT 'feature_usage', usage_id, 'usage_id:not_null' FROM feature_usage WHERE usage_id IS NULL
UNION ALL SELECT 'feature_usage', usage_id, 'subscription_id:not_null' FROM feature_usage
  WHERE subscription_id IS NULL
UNION ALL SELECT 'feature_usage', usage_id, 'subscription_id:relationship' FROM feature_usage u
  WHERE subscription_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = u.subscription_id)
UNION ALL SELECT 'support_tickets', ticket_id, 'ticket_id:not_null' FROM support_tickets WHERE ticket_id IS NULL
UNION ALL SELECT 'support_tickets', ticket_id, 'account_id:not_null' FROM support_tickets WHERE account_id IS NULL
UNION ALL SELECT 'support_tickets', ticket_id, 'account_id:relationship' FROM support_tickets t
  WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
UNION ALL SELECT 'support_tickets', ticket_id, 'priority:accepted_values' FROM support_tickets
  WHERE priority IS NOT NULL AND priority NOT IN ('low', 'medium', 'high', 'urgent')
UNION ALL SELECT 'churn_events', churn_event_id, 'churn_event_id:not_null' FROM churn_events
  WHERE churn_event_id IS NULL
UNION ALL SELECT 'churn_events', churn_event_id, 'account_id:not_null' FROM churn_events WHERE account_id IS NULL
UNION ALL SELECT 'churn_events', churn_event_id, 'account_id:relationship' FROM churn_events c
  WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)
"""

RAW_ROW_COUNTS = """
SELECT 'accounts' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM accounts
UNION ALL SELECT 'subscriptions', COUNT(*) FROM subscriptions
UNION ALL SELECT 'feature_usage', COUNT(*) FROM feature_usage
UNION ALL SELECT 'support_tickets', COUNT(*) FROM support_tickets
UNION ALL SELECT 'churn_events', COUNT(*) FROM churn_events
"""
