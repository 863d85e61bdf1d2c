-- Failure rate per lane yesterday and over the past week, message successes counted as reads.
WITH msg AS (
  SELECT m.*, CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) AS day,
         CASE WHEN automatic = 1 OR tag_read = 1 OR ocr = 1 OR manual_reason = 6 THEN 0
              WHEN automatic = 0 AND tag_read = 0 AND ocr = 0 AND manual_reason = 2 THEN 1
              ELSE 2 END AS outcome
  FROM message_passages m WHERE resend_no = 0
  QUALIFY row_number() OVER (PARTITION BY item_id) = 1
), ops AS (SELECT DISTINCT operator_code, operator_id FROM lanes),
reads AS (
  SELECT 'message' AS feed, o.operator_id, day, plaza, lane, upper(trim(device_id)) AS device_id, outcome
  FROM msg LEFT JOIN ops o ON o.operator_code = msg.operator_code
  WHERE day >= DATE '2024-12-25' AND day < DATE '2025-01-01' AND outcome IN (0, 1) AND device_id IS NOT NULL
  UNION ALL
  SELECT 'file', operator_id, CAST(passed_at AS DATE), plaza, lane, upper(trim(device_id)),
         CASE WHEN passage_status = 1 THEN 1 ELSE 0 END
  FROM file_details
  WHERE billing_status <> 2 AND device_id IS NOT NULL
    AND CAST(passed_at AS DATE) >= DATE '2024-12-25' AND CAST(passed_at AS DATE) < DATE '2025-01-01'
), agg AS (
  SELECT operator_id, plaza, lane,
         CAST(count(*) FILTER (WHERE day = DATE '2024-12-31') AS BIGINT) AS yesterday_reads,
         CAST(count(*) FILTER (WHERE day = DATE '2024-12-31' AND outcome = 1) AS BIGINT) AS yesterday_failures,
         CAST(count(*) AS BIGINT) AS week_reads,
         CAST(count(*) FILTER (WHERE outcome = 1) AS BIGINT) AS week_failures
  FROM reads GROUP BY operator_id, plaza, lane
)
SELECT operator_id, plaza, lane, yesterday_reads, yesterday_failures, week_reads, week_failures,
       CASE WHEN yesterday_reads > 0 THEN yesterday_failures / yesterday_reads END AS yesterday_rate,
       CASE WHEN week_reads > 0 THEN week_failures / week_reads END AS week_rate,
       CASE WHEN week_failures > 0 THEN yesterday_failures * 100.0 / (week_failures / 7.0) END AS pct
FROM agg
