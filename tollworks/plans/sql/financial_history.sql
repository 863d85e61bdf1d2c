-- Borrowing history: usage customers with loans and payback.
WITH h AS (
  SELECT s.customer_id, l.* FROM ledger l JOIN subscriptions s ON s.subscription_id = l.subscription_id
  WHERE l.occurred_at >= TIMESTAMP '2019-01-01'
), loans AS (
  SELECT customer_id, count(*) AS loans,
         count(*) FILTER (WHERE op_type IN (7, 22)) AS loans_highway,
         count(*) FILTER (WHERE op_type = 14) AS loans_parking,
         count(*) FILTER (WHERE op_type IN (23, 43)) AS loans_membership
  FROM h WHERE op_type IN (7, 14, 22, 23, 43) AND balance_before <= 0 GROUP BY customer_id
), pays AS (SELECT * FROM h WHERE op_type = 1 AND balance_before < 0),
matched AS (
  SELECT l.customer_id, l.entry_id AS loan_id, l.occurred_at AS loan_at,
         (SELECT min(p.entry_id) FROM pays p WHERE p.subscription_id = l.subscription_id AND p.entry_id > l.entry_id) AS pay_id
  FROM h l WHERE l.op_type IN (7, 14, 22, 23, 43) AND l.balance_before <= 0
), firsts AS (
  SELECT m.customer_id, m.pay_id, min(m.loan_id) AS loan_id FROM matched m WHERE m.pay_id IS NOT NULL GROUP BY 1, 2
), pairs AS (
  SELECT f.customer_id, date_diff('day', CAST(lo.occurred_at AS DATE), CAST(pa.occurred_at AS DATE)) AS days
  FROM firsts f JOIN ledger lo ON lo.entry_id = f.loan_id JOIN ledger pa ON pa.entry_id = f.pay_id
), payback AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS payback_pairs, CAST(trunc(sum(days) / count(*)) AS BIGINT) AS mean_payback_days
  FROM pairs GROUP BY customer_id
), usage AS (
  SELECT customer_id,
         CAST(count(*) FILTER (WHERE op_type IN (7, 22)) AS BIGINT) AS uses_highway,
         CAST(count(*) FILTER (WHERE op_type = 14) AS BIGINT) AS uses_parking,
         CAST(count(*) FILTER (WHERE op_type IN (23, 43)) AS BIGINT) AS uses_membership,
         avg(balance_before) AS mean_balance,
         avg(amount) FILTER (WHERE op_type = 1) AS mean_top_up
  FROM h GROUP BY customer_id
), fh AS (
  SELECT u.customer_id, CAST(lo.loans AS BIGINT) AS loans, CAST(lo.loans_highway AS BIGINT) AS loans_highway,
         CAST(lo.loans_parking AS BIGINT) AS loans_parking, CAST(lo.loans_membership AS BIGINT) AS loans_membership,
         u.uses_highway, u.uses_parking, u.uses_membership, u.mean_balance, u.mean_top_up, pb.mean_payback_days
  FROM usage u LEFT JOIN loans lo USING (customer_id) LEFT JOIN payback pb USING (customer_id)
)
SELECT * FROM fh
