-- Mean score and positive rate per score decile.
WITH u AS (
  SELECT s.customer_id, l.* FROM ledger l JOIN subscriptions s ON s.subscription_id = l.subscription_id
  WHERE l.op_type IN (7, 14, 22, 23, 43) AND l.occurred_at >= TIMESTAMP '2019-01-01'
), lt AS (
  SELECT u.customer_id, u.subscription_id, u.entry_id, u.occurred_at, u.op_type, u.amount, u.balance_before,
         u.plate, u.balance_before >= u.amount AS covered
  FROM u WHERE u.entry_id = (SELECT max(u2.entry_id) FROM u u2 WHERE u2.customer_id = u.customer_id)
), dic AS (
  SELECT lt.customer_id, lt.subscription_id,
         CAST(CASE WHEN c.entry_id IS NULL THEN NULL WHEN lt.covered IS NOT TRUE THEN 0
                   ELSE date_diff('day', CAST(c.occurred_at AS DATE), CAST(lt.occurred_at AS DATE)) END AS INTEGER) AS days_in_credit
  FROM lt LEFT JOIN ledger c ON c.entry_id = (
    SELECT max(l.entry_id) FROM ledger l WHERE l.subscription_id = lt.subscription_id
      AND l.balance_before <= 0 AND l.occurred_at < lt.occurred_at)
), ctx AS (
  SELECT lt.customer_id, lt.subscription_id,
         (SELECT lower(trim(s.vehicle_class)) FROM subscriptions s WHERE upper(trim(s.plate)) = upper(trim(lt.plate))
          ORDER BY s.subscription_id DESC LIMIT 1) AS vehicle_class,
         (SELECT s.axles FROM subscriptions s WHERE upper(trim(s.plate)) = upper(trim(lt.plate))
          ORDER BY s.subscription_id DESC LIMIT 1) AS axles,
         (SELECT CAST(l.balance_before + CASE WHEN l.op_type IN (1, 50) THEN l.amount ELSE -l.amount END AS DECIMAL(18,2))
          FROM ledger l WHERE l.subscription_id = lt.subscription_id ORDER BY l.entry_id DESC LIMIT 1) AS current_balance,
         (SELECT max(l.entry_id) FROM ledger l WHERE l.subscription_id = lt.subscription_id AND l.op_type = 1) AS last_top_up_id
  FROM lt
), ctx2 AS (
  SELECT ctx.*, (SELECT l.paid_by_card FROM ledger l WHERE l.entry_id = ctx.last_top_up_id) AS last_top_up_card FROM ctx
), prof AS (
  SELECT lt.customer_id,
         CASE WHEN lt.op_type IN (7, 22) THEN 'highway' WHEN lt.op_type = 14 THEN 'parking'
              WHEN lt.op_type IN (23, 43) THEN 'membership' END AS usage_type,
         lt.covered, dic.days_in_credit,
         CAST(CASE WHEN lt.covered THEN 0 ELSE date_diff('day', CAST(lt.occurred_at AS DATE), DATE '2025-01-01') END AS INTEGER) AS days_owing,
         CASE WHEN lt.covered THEN 'no_loan' WHEN ctx2.current_balance >= 0 THEN 'repaid' ELSE 'not_repaid' END AS debt_state,
         ctx2.vehicle_class, ctx2.axles, ctx2.current_balance,
         CAST(2025 - year(c.birth_date) AS INTEGER) AS age, c.sex_code, c.marital_code, c.state, s.plan, c.is_person
  FROM lt JOIN dic USING (customer_id) JOIN ctx2 USING (customer_id)
  LEFT JOIN customers c ON c.customer_id = lt.customer_id
  LEFT JOIN subscriptions s ON s.subscription_id = lt.subscription_id
),
h AS (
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
),
feat AS (SELECT * FROM prof JOIN fh USING (customer_id)),
lab AS (
  SELECT customer_id, CASE WHEN mean_payback_days > 15 THEN 1.0 ELSE 0.0 END AS label,
         days_owing > 15 AS owing_over, mean_payback_days
  FROM feat WHERE loans > 0 AND mean_payback_days IS NOT NULL
),
sc AS (
  SELECT 'loans' AS model, l.customer_id, l.label, coalesce(round(f.loans / (f.loans + 10.0), 4), 0.0) AS score
  FROM lab l JOIN feat f USING (customer_id)
),
sc2 AS (
  SELECT * FROM sc UNION ALL
  SELECT 'balance', l.customer_id, l.label, coalesce(round(1.0 / (1.0 + exp(f.mean_balance / 1000.0)), 4), 0.5)
  FROM lab l JOIN feat f USING (customer_id)
),
th AS (SELECT round(0.10 + 0.05 * i, 2) AS threshold FROM range(18) t(i)),
cm AS (
  SELECT s.model, t.threshold,
         CAST(count(*) FILTER (WHERE s.score > t.threshold AND s.label = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE s.score > t.threshold AND s.label <> 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE s.score <= t.threshold AND s.label = 1) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE s.score <= t.threshold AND s.label <> 1) AS BIGINT) AS tn
  FROM sc2 s CROSS JOIN th t GROUP BY 1, 2
),
rates AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp * 1.0 / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN NULL ELSE tp * 1.0 / (tp + fn) END AS recall
  FROM cm
),
rated AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM rates
),
swept AS (
  SELECT r.*, coalesce(r.threshold = (SELECT min(r2.threshold) FROM rated r2 WHERE r2.model = r.model
      AND r2.f1 = (SELECT max(r3.f1) FROM rated r3 WHERE r3.model = r.model)), false) AS best
  FROM rated r
),
aucs AS (
  SELECT p.model, (count(*) FILTER (WHERE p.score > n.score) + 0.5 * count(*) FILTER (WHERE p.score = n.score))
         / count(*) AS auc
  FROM sc2 p JOIN sc2 n ON p.model = n.model AND p.label = 1 AND n.label <> 1 GROUP BY p.model
)
SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS rows, avg(score) AS mean_score,
       avg(label) AS positive_rate FROM sc GROUP BY 1
