-- Disputes per road operator and month of passage, with dispute and approval rates.
WITH ops AS (SELECT lane_id, min(operator_id) AS operator_id FROM lanes GROUP BY lane_id),
rows AS (
  SELECT o.operator_id, CAST(date_trunc('month', l.passed_at) AS DATE) AS month, l.disputed_at,
         replace(lower(trim(l.dispute_status)), ' ', '_') AS status
  FROM passage_links l LEFT JOIN ops o ON o.lane_id = l.lane_id
), agg AS (
  SELECT operator_id, month, CAST(count(*) AS BIGINT) AS transactions,
         CAST(count(*) FILTER (WHERE disputed_at IS NOT NULL) AS BIGINT) AS disputed,
         CAST(count(*) FILTER (WHERE disputed_at IS NOT NULL AND status = 'under_review') AS BIGINT) AS under_review,
         CAST(count(*) FILTER (WHERE disputed_at IS NOT NULL AND status = 'approved') AS BIGINT) AS approved,
         CAST(count(*) FILTER (WHERE disputed_at IS NOT NULL AND status = 'refused') AS BIGINT) AS refused
  FROM rows GROUP BY 1, 2
)
SELECT operator_id, month, transactions, disputed, under_review, approved, refused,
       disputed / transactions AS dispute_rate,
       CASE WHEN approved + refused > 0 THEN approved / (approved + refused) END AS approval_rate
FROM agg
