-- Monthly snapshot of persons outside the partner segment with one (segment, cancel month) pair.
WITH RECURSIVE dr AS (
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
), pm AS (SELECT DISTINCT tax_key, month, coalesce(segment, 'none') AS seg FROM panel),
mi AS (SELECT month, row_number() OVER (ORDER BY month) AS i FROM months),
rec AS (
  SELECT p.tax_key, 1 AS i, p.seg AS path FROM pm p JOIN mi USING (month) WHERE mi.i = 1
  UNION ALL
  SELECT r.tax_key, r.i + 1, r.path || ' > ' || p.seg
  FROM rec r JOIN mi ON mi.i = r.i + 1 JOIN pm p ON p.tax_key = r.tax_key AND p.month = mi.month
), paths AS (
  SELECT path, CAST(count(DISTINCT tax_key) AS BIGINT) AS people, CAST(count(*) AS BIGINT) AS path_rows
  FROM rec WHERE i = (SELECT max(i) FROM mi) GROUP BY path
)
SELECT * FROM direct
