-- Distinct scored reads of both feeds; message rows take operator ids from the lanes.
WITH msg AS (
  SELECT m.*, CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) AS day,
         CASE WHEN automatic = 1 OR tag_read = 1 OR ocr = 1 OR manual_reason = 6 THEN 0
              WHEN automatic = 0 AND tag_read = 0 AND ocr = 0 AND manual_reason = 2 THEN 1
              ELSE 2 END AS outcome
  FROM message_passages m WHERE resend_no = 0
), ops AS (SELECT DISTINCT operator_code, operator_id FROM lanes)
SELECT DISTINCT 'message' AS feed, o.operator_id, day, plaza, lane, upper(trim(device_id)) AS device_id, outcome
FROM msg LEFT JOIN ops o ON o.operator_code = msg.operator_code
WHERE day >= DATE '2024-12-02' AND day < DATE '2025-01-01' AND outcome = 1 AND device_id IS NOT NULL
UNION
SELECT DISTINCT 'file', operator_id, CAST(passed_at AS DATE), plaza, lane, upper(trim(device_id)),
       CASE WHEN passage_status = 1 THEN 1 ELSE 0 END
FROM file_details
WHERE billing_status <> 2 AND device_id IS NOT NULL
  AND CAST(passed_at AS DATE) >= DATE '2024-12-02' AND CAST(passed_at AS DATE) < DATE '2025-01-01'
