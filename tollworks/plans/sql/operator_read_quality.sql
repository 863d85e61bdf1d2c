-- Monthly failure rate per operator and feed over the whole tables.
WITH msg AS (
  SELECT DISTINCT m.item_id, o.operator_id,
         CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) AS day,
         CASE WHEN automatic = 1 OR tag_read = 1 OR ocr = 1 OR manual_reason = 6 THEN 0
              WHEN automatic = 0 AND tag_read = 0 AND ocr = 0 AND manual_reason = 2 THEN 1
              ELSE 2 END AS outcome
  FROM message_passages m LEFT JOIN (SELECT DISTINCT operator_code, operator_id FROM lanes) o
    ON o.operator_code = m.operator_code
  WHERE resend_no = 0
), rows AS (
  SELECT operator_id, 'message' AS feed, date_trunc('month', day) AS month, outcome FROM msg
  UNION ALL
  SELECT operator_id, 'file', date_trunc('month', passed_at), CASE WHEN passage_status = 1 THEN 1 ELSE 0 END
  FROM file_details WHERE billing_status <> 2
)
SELECT operator_id, feed, CAST(month AS DATE) AS month,
       CAST(count(*) FILTER (WHERE outcome IN (0, 1)) AS BIGINT) AS reads,
       CAST(count(*) FILTER (WHERE outcome = 1) AS BIGINT) AS failures,
       CASE WHEN count(*) FILTER (WHERE outcome IN (0, 1)) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE outcome = 1) * 1.0 / count(*) FILTER (WHERE outcome IN (0, 1)) END AS rate
FROM rows GROUP BY 1, 2, 3
