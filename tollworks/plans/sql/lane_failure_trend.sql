-- Daily failure rate per lane over the scoring window, with the pooled rate of the trailing 7 days.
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
  WHERE day >= DATE '2024-12-02' AND day < DATE '2025-01-01' AND outcome IN (0, 1) AND device_id IS NOT NULL
  UNION ALL
  SELECT 'file', operator_id, CAST(passed_at AS DATE), plaza, lane, upper(trim(device_id)),
         CASE WHEN passage_status = 1 THEN 1 ELSE 0 END
  FROM file_details
  WHERE billing_status <> 2 AND device_id IS NOT NULL
    AND CAST(passed_at AS DATE) >= DATE '2024-12-02' AND CAST(passed_at AS DATE) < DATE '2025-01-01'
), daily AS (
  SELECT operator_id, plaza, lane, day, CAST(count(*) AS BIGINT) AS reads,
         CAST(count(*) FILTER (WHERE outcome = 1) AS BIGINT) AS failures
  FROM reads GROUP BY 1, 2, 3, 4
), tr AS (
  SELECT *, failures / reads AS failure_rate,
         CAST(sum(reads) OVER w AS BIGINT) AS trailing_reads, CAST(sum(failures) OVER w AS BIGINT) AS trailing_failures
  FROM daily
  WINDOW w AS (PARTITION BY operator_id, plaza, lane ORDER BY CAST(day - DATE '1970-01-01' AS INTEGER)
               RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT operator_id, plaza, lane, day, reads, failures, failure_rate, trailing_reads, trailing_failures,
       trailing_failures / trailing_reads AS trailing_rate
FROM tr
