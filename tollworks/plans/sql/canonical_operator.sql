-- Volume per cleaned operator name matching a reported operator.
WITH reg AS (
  SELECT DISTINCT lane_id, operator_id, legal_name, coalesce(group_name, 'no group') AS group_name, state
  FROM lanes WHERE partner_type = 'concession'
), vol AS (
  SELECT r.legal_name, r.group_name, CAST(date_trunc('month', p.passed_at) AS DATE) AS month, r.state,
         CAST(count(*) AS BIGINT) AS transactions
  FROM passage_links p JOIN reg r ON r.lane_id = p.lane_id
  WHERE p.passed_at >= TIMESTAMP '2024-06-01'
  GROUP BY 1, 2, 3, 4
), clean_vol AS (
  SELECT *, trim(regexp_replace(regexp_replace(split_part(lower(legal_name), ' - ', 1), ' (s\.a\.|s/a|sa)$', ''), '\s+', ' ', 'g')) AS operator FROM vol
), rep AS (
  SELECT *, trim(regexp_replace(regexp_replace(split_part(lower(operator), ' - ', 1), ' (s\.a\.|s/a|sa)$', ''), '\s+', ' ', 'g')) AS op FROM reported_shares
), canon AS (
  SELECT operator, month, state, CAST(sum(transactions) AS BIGINT) AS transactions
  FROM clean_vol WHERE operator IN (SELECT op FROM rep) GROUP BY 1, 2, 3
), sh AS (
  SELECT op AS operator, month, avg(provider_a) AS a, avg(provider_b) AS b, avg(provider_c) AS c,
         avg(provider_d) AS d, avg(provider_e) AS e
  FROM rep WHERE provider_a IS NOT NULL AND provider_b IS NOT NULL AND provider_c IS NOT NULL
    AND provider_d IS NOT NULL AND provider_e IS NOT NULL GROUP BY 1, 2
), pv AS (
  SELECT c.operator, c.month, c.state, x.provider, c.transactions, c.transactions * x.share AS estimate
  FROM canon c JOIN sh s ON s.operator = c.operator AND s.month = c.month,
  LATERAL (VALUES ('a', s.a), ('b', s.b), ('c', s.c), ('d', s.d), ('e', s.e)) x(provider, share)
), ss AS (
  SELECT state, month, provider,
         CASE WHEN sum(sum(estimate)) OVER (PARTITION BY state, month) = 0 THEN NULL
              ELSE sum(estimate) / sum(sum(estimate)) OVER (PARTITION BY state, month) END AS share
  FROM pv GROUP BY 1, 2, 3
), regions AS (SELECT DISTINCT state, region FROM lanes),
imp AS (
  SELECT state, month, provider, share, false AS imputed FROM ss
  UNION ALL
  SELECT r.state, m.month, m.provider, m.share, true
  FROM regions r JOIN (
    SELECT g.region, s.month, s.provider, avg(s.share) AS share FROM ss s JOIN regions g USING (state)
    GROUP BY 1, 2, 3) m ON m.region = r.region
  WHERE NOT EXISTS (SELECT 1 FROM ss o WHERE o.state = r.state AND o.month = m.month)
), weights AS (SELECT state, count(*) AS w FROM lanes GROUP BY state),
nat AS (
  SELECT month, provider, sum(share * w) / sum(w) AS share FROM imp JOIN weights USING (state) GROUP BY 1, 2
)
SELECT * FROM canon
