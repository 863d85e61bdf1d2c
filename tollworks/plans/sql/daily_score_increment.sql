-- The same log, built by daily runs; equal to the whole-window log.
WITH msg AS (
  SELECT m.*, CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) AS day,
         CASE WHEN automatic = 1 OR tag_read = 1 OR ocr = 1 OR manual_reason = 6 THEN 0
              WHEN automatic = 0 AND tag_read = 0 AND ocr = 0 AND manual_reason = 2 THEN 1
              ELSE 2 END AS outcome
  FROM message_passages m WHERE resend_no = 0
), ops AS (SELECT DISTINCT operator_code, operator_id FROM lanes),
reads AS (
  SELECT DISTINCT 'message' AS feed, o.operator_id, day, plaza, lane, upper(trim(device_id)) AS device_id, outcome
  FROM msg LEFT JOIN ops o ON o.operator_code = msg.operator_code
  WHERE day >= DATE '2024-12-02' AND day < DATE '2025-01-01' AND outcome = 1 AND device_id IS NOT NULL
  UNION
  SELECT DISTINCT 'file', operator_id, CAST(passed_at AS DATE), plaza, lane, upper(trim(device_id)),
         CASE WHEN passage_status = 1 THEN 1 ELSE 0 END
  FROM file_details
  WHERE billing_status <> 2 AND device_id IS NOT NULL
    AND CAST(passed_at AS DATE) >= DATE '2024-12-02' AND CAST(passed_at AS DATE) < DATE '2025-01-01'
),
seg AS (
  SELECT s.subscription_id,
         CASE WHEN EXISTS (SELECT 1 FROM active_base a
                           WHERE a.subscription_id = s.subscription_id AND a.cobrand_billed = 1
                             AND a.active_on >= DATE '2024-12-01' AND a.active_on < DATE '2025-01-01')
              THEN 'cobrand' ELSE lower(trim(s.segment)) END AS segment
  FROM subscriptions s
),
dev AS (
  SELECT upper(trim(s.device_id)) AS device_id, s.subscription_id, seg.segment,
         p.message_fail, p.file_fail, p.file_ok
  FROM subscriptions s JOIN seg USING (subscription_id)
  JOIN score_params p ON lower(trim(p.segment)) = seg.segment
  WHERE s.cancelled_at IS NULL OR s.cancelled_at >= TIMESTAMP '2025-01-01'
),
log AS (
  SELECT r.device_id, r.day,
         CAST(sum(CASE WHEN r.feed = 'message' THEN d.message_fail
                       WHEN r.outcome = 1 THEN d.file_fail ELSE d.file_ok END) AS BIGINT) AS raw_score
  FROM reads r JOIN dev d ON d.device_id = r.device_id
  GROUP BY r.device_id, r.day
),
state AS (
  SELECT s.subscription_id, s.customer_id, s.tag_id, s.device_id, s.serial, seg.segment,
         CAST(coalesce((SELECT sum(greatest(l.raw_score, 0)) FROM log l WHERE l.device_id = upper(trim(s.device_id))), 0) AS BIGINT) AS score,
         coalesce((SELECT max(l.day) FROM log l WHERE l.device_id = upper(trim(s.device_id))), DATE '2000-01-01') AS scored_on
  FROM subscriptions s JOIN seg USING (subscription_id)
  WHERE s.cancelled_at IS NULL OR s.cancelled_at >= TIMESTAMP '2025-01-01'
)
SELECT device_id, day, raw_score, greatest(raw_score, 0) AS score FROM log
