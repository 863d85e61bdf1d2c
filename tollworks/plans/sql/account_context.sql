-- Vehicle, current balance and latest top-up of the last transaction.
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
)
SELECT customer_id, subscription_id, vehicle_class, axles, current_balance, last_top_up_id, last_top_up_card FROM ctx2
