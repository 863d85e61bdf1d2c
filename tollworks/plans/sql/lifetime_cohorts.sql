-- Lifetimes by sub-segment, entry and exit cohort and months lived.
WITH lt AS (
  SELECT r.subscription_id AS root_id, e.subscription_id, r.sub_segment,
         CAST(date_trunc('month', r.started_at) AS DATE) AS entry_month,
         CAST(date_trunc('month', e.cancelled_at) AS DATE) AS exit_month,
         CAST(date_diff('day', CAST(r.started_at AS DATE), CAST(e.cancelled_at AS DATE)) AS INTEGER) AS days,
         CAST((year(e.cancelled_at) * 12 + month(e.cancelled_at)) - (year(r.started_at) * 12 + month(r.started_at)) AS INTEGER) AS months
  FROM subscriptions r JOIN subscriptions e ON e.first_subscription_id = r.subscription_id
  WHERE r.origin_subscription_id IS NULL AND r.started_at >= TIMESTAMP '2014-01-01' AND e.cancelled_at IS NOT NULL
), co AS (
  SELECT sub_segment, entry_month, exit_month, months, CAST(count(*) AS BIGINT) AS subscriptions FROM lt GROUP BY 1, 2, 3, 4
)
SELECT * FROM co
