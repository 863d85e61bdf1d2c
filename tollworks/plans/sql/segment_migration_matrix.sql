-- People moving between segments from one snapshot month to the next ('none' when absent).
WITH dr AS (
  SELECT DISTINCT CAST(date_trunc('month', a.active_on) AS DATE) AS month, regexp_replace(regexp_replace(s.tax_id, '[^0-9]', '', 'g'), '^0+', '') AS tax_key,
         lower(trim(a.segment)) AS segment, CAST(date_trunc('month', s.cancelled_at) AS DATE) AS cancel_month
  FROM active_base a JOIN subscriptions s ON s.subscription_id = a.subscription_id
  WHERE lower(trim(a.segment)) <> 'partner' AND s.tax_id IS NOT NULL
    AND length(regexp_replace(s.tax_id, '[^0-9]', '', 'g')) <= 11
), direct AS (
  SELECT month, tax_key, max(segment) AS segment, max(cancel_month) AS cancel_month FROM dr
  GROUP BY 1, 2 HAVING count(*) = 1
), pr AS (
  SELECT DISTINCT CAST(date_trunc('month', a.active_on) AS DATE) AS month,
         regexp_replace(regexp_replace(regexp_extract(s.partner_code, '^[^-]*-(.*)-[^-]*$', 1), '[^0-9]', '', 'g'), '^0+', '') AS tax_key,
         lower(trim(a.segment)) AS segment, CAST(date_trunc('month', s.cancelled_at) AS DATE) AS cancel_month
  FROM active_base a JOIN subscriptions s ON s.subscription_id = a.subscription_id
  WHERE lower(trim(a.segment)) = 'partner' AND s.partner_code IS NOT NULL
    AND coalesce(lower(trim(s.sub_segment)) <> 'insurer', true) AND coalesce(lower(trim(s.plan)) <> 'digital', true)
    AND length(regexp_replace(regexp_extract(s.partner_code, '^[^-]*-(.*)-[^-]*$', 1), '[^0-9]', '', 'g')) <= 11
), partner AS (
  SELECT month, tax_key, max(segment) AS segment, max(cancel_month) AS cancel_month FROM pr
  GROUP BY 1, 2 HAVING count(*) = 1
), snap AS (SELECT DISTINCT tax_key, month, segment FROM (SELECT * FROM direct UNION ALL SELECT * FROM partner)),
months AS (SELECT DISTINCT CAST(date_trunc('month', active_on) AS DATE) AS month FROM active_base),
cohort AS (SELECT DISTINCT tax_key FROM snap WHERE month = (SELECT min(month) FROM months)),
panel AS (
  SELECT c.tax_key, m.month, s.segment FROM cohort c CROSS JOIN months m
  LEFT JOIN snap s ON s.tax_key = c.tax_key AND s.month = m.month
), cells AS (SELECT DISTINCT tax_key, month, coalesce(segment, 'none') AS segment FROM panel),
nx AS (SELECT month, lead(month) OVER (ORDER BY month) AS next_month FROM months),
moves AS (
  SELECT a.month AS from_month, b.month AS to_month, a.segment AS from_segment, b.segment AS to_segment, a.tax_key
  FROM cells a JOIN nx ON nx.month = a.month JOIN cells b ON b.tax_key = a.tax_key AND b.month = nx.next_month
), sizes AS (
  SELECT a.month AS from_month, a.segment AS from_segment, count(*) AS n
  FROM cells a JOIN nx ON nx.month = a.month WHERE nx.next_month IS NOT NULL GROUP BY 1, 2
)
SELECT m.from_month, m.to_month, m.from_segment, m.to_segment, CAST(count(*) AS BIGINT) AS people,
       count(*) / max(s.n) AS share
FROM moves m JOIN sizes s ON s.from_month = m.from_month AND s.from_segment = m.from_segment
GROUP BY 1, 2, 3, 4
