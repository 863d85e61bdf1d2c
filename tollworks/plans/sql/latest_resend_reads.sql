-- Highest resend (then greatest item id) per operator passage within the 60 days before 2025-01-01.
WITH m AS (
  SELECT DISTINCT operator_code, operator_passage_id, item_id, resend_no, upper(trim(device_id)) AS device_id,
         CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) AS day,
         CASE WHEN automatic = 1 OR tag_read = 1 OR ocr = 1 OR manual_reason = 6 THEN 0
              WHEN automatic = 0 AND tag_read = 0 AND ocr = 0 AND manual_reason = 2 THEN 1
              ELSE 2 END AS outcome
  FROM message_passages
  WHERE CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) >= DATE '2024-11-02'
    AND CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) < DATE '2025-01-01'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY operator_code, operator_passage_id
                               ORDER BY resend_no DESC, item_id DESC) AS rn FROM m
)
SELECT operator_code, operator_passage_id, item_id, resend_no, device_id, day, outcome FROM ranked WHERE rn = 1
