-- Points per subscription, month and metric.
WITH m AS (
  SELECT DISTINCT * FROM monthly_metrics WHERE month IN (DATE '2024-10-01', DATE '2024-11-01', DATE '2024-12-01')
), subs AS (SELECT DISTINCT subscription_id FROM m),
months AS (SELECT * FROM (VALUES (DATE '2024-10-01'), (DATE '2024-11-01'), (DATE '2024-12-01')) v(month)),
cur AS (
  SELECT s.subscription_id,
         coalesce((SELECT CAST(m2.current_balance AS DOUBLE) FROM m m2 WHERE m2.subscription_id = s.subscription_id
                   ORDER BY m2.month DESC LIMIT 1), 0.0) AS current_balance
  FROM subs s
),
inp AS (
  SELECT s.subscription_id, mo.month, lower(trim(m.billing_status)) AS billing_status,
         coalesce(CAST(m.month_end_balance AS DOUBLE), 0.0) AS month_end_balance, cur.current_balance,
         coalesce(m.top_up_errors, 0) AS top_up_errors, coalesce(m.tickets, 0) AS tickets,
         coalesce(m.highway_passages, 0) AS highway_passages, coalesce(m.parking_passages, 0) AS parking_passages,
         coalesce(m.transit_passages, 0) AS transit_passages,
         CASE WHEN coalesce(m.postcode_fees, 0) = 0 AND coalesce(m.postcode_billed, 0) = 0 THEN 0.0
              WHEN coalesce(m.postcode_fees, 0) = 0 THEN NULL
              ELSE coalesce(m.postcode_billed, 0) * 100.0 / m.postcode_fees END AS postcode_rate,
         CASE WHEN coalesce(m.card_prefix_fees, 0) = 0 AND coalesce(m.card_prefix_billed, 0) = 0 THEN 0.0
              WHEN coalesce(m.card_prefix_fees, 0) = 0 THEN NULL
              ELSE coalesce(m.card_prefix_billed, 0) * 100.0 / m.card_prefix_fees END AS card_rate
  FROM subs s CROSS JOIN months mo
  LEFT JOIN m ON m.subscription_id = s.subscription_id AND m.month = mo.month
  JOIN cur ON cur.subscription_id = s.subscription_id
),
pts AS (
  SELECT subscription_id, month, 'billing' AS metric, CASE WHEN billing_status IN ('paid', 'exempt') THEN 30.0 ELSE 0.0 END AS points FROM inp
  UNION ALL SELECT subscription_id, month, 'balance', CASE WHEN month_end_balance >= 30 THEN 20.0 ELSE 0.0 END FROM inp
  UNION ALL SELECT subscription_id, month, 'top_up_errors', CASE WHEN top_up_errors < 5.25 THEN 7.5 WHEN top_up_errors < 10.5 THEN 5.0 WHEN top_up_errors < 15.75 THEN 2.5 ELSE 0.0 END FROM inp
  UNION ALL SELECT subscription_id, month, 'tickets', CASE WHEN tickets < 11.25 THEN 7.5 WHEN tickets < 22.5 THEN 5.0 WHEN tickets < 33.75 THEN 2.5 ELSE 0.0 END FROM inp
  UNION ALL SELECT subscription_id, month, 'postcode', CASE WHEN postcode_rate = 0 THEN 0.0 WHEN postcode_rate <= 25 THEN 2.5 WHEN postcode_rate <= 50 THEN 5.0 WHEN postcode_rate <= 75 THEN 7.5 WHEN postcode_rate <= 100 THEN 10.0 END FROM inp
  UNION ALL SELECT subscription_id, month, 'card', CASE WHEN card_rate = 0 THEN 0.0 WHEN card_rate <= 25 THEN 2.5 WHEN card_rate <= 50 THEN 5.0 WHEN card_rate <= 75 THEN 7.5 WHEN card_rate <= 100 THEN 10.0 END FROM inp
  UNION ALL SELECT subscription_id, month, 'highway', CASE WHEN highway_passages = 0 THEN 0.0 WHEN highway_passages <= 25 THEN 2.5 WHEN highway_passages <= 50 THEN 5.0 WHEN highway_passages <= 75 THEN 7.5 ELSE 10.0 END FROM inp
  UNION ALL SELECT subscription_id, month, 'parking', CASE WHEN parking_passages = 0 THEN 0.0 WHEN parking_passages <= 5 THEN 2.5 WHEN parking_passages <= 10 THEN 5.0 WHEN parking_passages <= 15 THEN 7.5 ELSE 10.0 END FROM inp
  UNION ALL SELECT subscription_id, month, 'transit', CASE WHEN transit_passages = 0 THEN 0.0 WHEN transit_passages <= 10 THEN 2.5 WHEN transit_passages <= 20 THEN 5.0 WHEN transit_passages <= 30 THEN 7.5 ELSE 10.0 END FROM inp
),
score AS (
  SELECT p.subscription_id,
         CASE WHEN bool_or(p.points IS NULL) THEN NULL ELSE sum(p.points) END
         + CASE WHEN max(c.current_balance) >= 30 THEN 20.0 ELSE 0.0 END AS score
  FROM pts p JOIN cur c USING (subscription_id) GROUP BY p.subscription_id
)
SELECT * FROM pts
