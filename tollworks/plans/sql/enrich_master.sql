-- Customers enriched from vendor deliveries, master values first.
WITH d AS (SELECT DISTINCT *, regexp_replace(regexp_replace(tax_id, '[^0-9]', '', 'g'), '^0+', '') AS tk FROM vendor_delivery),
vend AS (
  SELECT c.customer_id,
    (SELECT d.income_band FROM d WHERE d.tk = regexp_replace(regexp_replace(c.tax_id, '[^0-9]', '', 'g'), '^0+', '') AND d.income_band IS NOT NULL ORDER BY d.delivered_on DESC, d.income_band DESC LIMIT 1) AS v_income,
    (SELECT d.occupation FROM d WHERE d.tk = regexp_replace(regexp_replace(c.tax_id, '[^0-9]', '', 'g'), '^0+', '') AND d.occupation IS NOT NULL ORDER BY d.delivered_on DESC, d.occupation DESC LIMIT 1) AS v_occupation,
    (SELECT d.tax_status FROM d WHERE d.tk = regexp_replace(regexp_replace(c.tax_id, '[^0-9]', '', 'g'), '^0+', '') AND d.tax_status IS NOT NULL ORDER BY d.delivered_on DESC, d.tax_status DESC LIMIT 1) AS v_status,
    (SELECT d.postcode FROM d WHERE d.tk = regexp_replace(regexp_replace(c.tax_id, '[^0-9]', '', 'g'), '^0+', '') AND d.postcode IS NOT NULL ORDER BY d.delivered_on DESC, d.postcode DESC LIMIT 1) AS v_postcode
  FROM customers c
), em AS (
  SELECT c.customer_id, regexp_replace(regexp_replace(c.tax_id, '[^0-9]', '', 'g'), '^0+', '') AS tax_key,
         lower(nullif(coalesce(c.income_band, v.v_income), '')) AS income_band,
         lower(nullif(coalesce(c.occupation, v.v_occupation), '')) AS occupation,
         CASE WHEN lower(v.v_status) IN ('regular', 'suspended', 'cancelled', 'pending', 'unknown') THEN lower(v.v_status) END AS tax_status,
         nullif(coalesce(c.postcode, v.v_postcode), '') AS postcode,
         length(regexp_replace(c.tax_id, '[^0-9]', '', 'g')) <= 11 AS is_person
  FROM customers c JOIN vend v USING (customer_id)
), lam0 AS (
  SELECT regexp_replace(regexp_replace(s.tax_id, '[^0-9]', '', 'g'), '^0+', '') AS tax_key, CAST(date_trunc('month', a.active_on) AS DATE) AS month, lower(trim(a.segment)) AS segment
  FROM active_base a JOIN subscriptions s ON s.subscription_id = a.subscription_id
  WHERE s.tax_id IS NOT NULL AND lower(trim(a.segment)) <> 'cobrand'
), lam1 AS (
  SELECT tax_key, max(month) AS last_month FROM lam0 GROUP BY tax_key
), lam AS (
  SELECT l.tax_key, l.last_month,
         (SELECT min(segment) FROM lam0 WHERE lam0.tax_key = l.tax_key AND lam0.month = l.last_month) AS segment,
         CAST(row_number() OVER (ORDER BY l.last_month DESC, l.tax_key DESC) AS BIGINT) AS seq
  FROM lam1 l
), fw AS (
  SELECT subscription_id, regexp_replace(regexp_replace(tax_id, '[^0-9]', '', 'g'), '^0+', '') AS tax_key, waiver_pct FROM subscriptions
  WHERE waiver_pct IS NOT NULL AND lower(trim(plan)) IN ('monthly basic', 'annual plus', 'fleet flex')
    AND (waiver_pct = 100 OR (waiver_pct = 0
         AND (lower(strip_accents(waiver_text)) LIKE '%isen%' OR lower(strip_accents(waiver_text)) LIKE '%mensalidade%')
         AND TIMESTAMP '2025-01-01' >= waiver_from AND (waiver_to IS NULL OR TIMESTAMP '2025-01-01' < waiver_to)))
), pc0 AS (
  SELECT s.*, regexp_replace(regexp_replace(s.tax_id, '[^0-9]', '', 'g'), '^0+', '') AS tax_key,
         ((s.waiver_pct IS NULL OR s.waiver_to < TIMESTAMP '2025-01-01')
          AND s.subscription_id NOT IN (SELECT subscription_id FROM fw)) AS pays
  FROM subscriptions s
  WHERE lower(trim(s.plan)) IN ('monthly basic', 'annual plus', 'fleet flex')
    AND (s.cancelled_at IS NULL OR s.cancelled_at >= TIMESTAMP '2025-01-01') AND s.tax_id IS NOT NULL
    AND s.subscription_id NOT IN (SELECT subscription_id FROM active_base WHERE cobrand_billed = 1)
), pc AS (
  SELECT tax_key, min(started_at) AS first_started, arg_max(plan, (started_at, subscription_id)) AS latest_plan,
         bool_or(coalesce(pays, false)) AS paying
  FROM pc0 GROUP BY tax_key
), pk AS (
  SELECT tax_key, bool_or(income_band IS NULL) AS no_income, bool_or(occupation IS NULL) AS no_occupation,
         bool_or(income_band IS NULL OR occupation IS NULL OR tax_status IS NULL OR postcode IS NULL) AS no_any
  FROM em WHERE is_person AND tax_key IS NOT NULL GROUP BY tax_key
), g1 AS (SELECT tax_key FROM pk WHERE tax_key IN (SELECT tax_key FROM pc WHERE paying)),
g2 AS (SELECT tax_key FROM pk WHERE no_income AND no_occupation ORDER BY tax_key LIMIT 50000),
g3 AS (SELECT tax_key FROM pk WHERE no_any),
pg AS (
  SELECT g.grp, g.tax_key, g.tax_key IN (SELECT tax_key FROM g1) AS in_group1, g.tax_key IN (SELECT tax_key FROM g2) AS in_group2
  FROM (SELECT 1 AS grp, tax_key FROM g1 UNION ALL SELECT 2, tax_key FROM g2 UNION ALL SELECT 3, tax_key FROM g3) g
)
SELECT customer_id, tax_key, income_band, occupation, tax_status, postcode FROM em
