-- First sends of the 30 days before 2025-01-01 (UTC passage day), classified; one row per item.
SELECT DISTINCT item_id, operator_code, upper(trim(device_id)) AS device_id, plaza, lane,
       CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) AS day,
       CASE WHEN automatic = 1 OR tag_read = 1 OR ocr = 1 OR manual_reason = 6 THEN 0
            WHEN automatic = 0 AND tag_read = 0 AND ocr = 0 AND manual_reason = 2 THEN 1
            ELSE 2 END AS outcome
FROM message_passages
WHERE resend_no = 0
  AND CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) >= DATE '2024-12-02'
  AND CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) < DATE '2025-01-01'
