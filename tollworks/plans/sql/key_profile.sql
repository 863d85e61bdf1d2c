-- Uniqueness figures of candidate key columns.
WITH v AS (
  SELECT 'ledger' AS table_name, 'entry_id' AS "column", CAST(entry_id AS VARCHAR) AS k FROM ledger
  UNION ALL SELECT 'ledger', 'subscription_id', CAST(subscription_id AS VARCHAR) FROM ledger
  UNION ALL SELECT 'subscriptions', 'subscription_id', CAST(subscription_id AS VARCHAR) FROM subscriptions
  UNION ALL SELECT 'subscriptions', 'tax_id', tax_id FROM subscriptions
  UNION ALL SELECT 'message_passages', 'item_id', CAST(item_id AS VARCHAR) FROM message_passages
), c AS (SELECT table_name, "column", k, count(*) AS n FROM v WHERE k IS NOT NULL GROUP BY 1, 2, 3)
SELECT table_name, "column", CAST(sum(n) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS distinct_values,
       CAST(max(n) AS BIGINT) AS max_multiplicity, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys
FROM c GROUP BY 1, 2
