-- Quartiles of the middle 60% of rows of each count metric.
WITH v AS (
  SELECT 'top_up_errors' AS metric, CAST(top_up_errors AS DOUBLE) AS value, month, subscription_id FROM monthly_metrics
  UNION ALL SELECT 'tickets', tickets, month, subscription_id FROM monthly_metrics
  UNION ALL SELECT 'highway_passages', highway_passages, month, subscription_id FROM monthly_metrics
  UNION ALL SELECT 'parking_passages', parking_passages, month, subscription_id FROM monthly_metrics
  UNION ALL SELECT 'transit_passages', transit_passages, month, subscription_id FROM monthly_metrics
), r AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value, month, subscription_id) AS pos,
         count(*) OVER (PARTITION BY metric) AS n
  FROM v WHERE value IS NOT NULL
)
SELECT metric, CAST(count(*) AS BIGINT) AS kept, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
       quantile_cont(value, 0.75) AS q3
FROM r WHERE pos > floor(0.2 * n) AND pos <= n - floor(0.2 * n) GROUP BY metric
