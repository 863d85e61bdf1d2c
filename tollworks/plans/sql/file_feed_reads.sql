-- Billable file lines of the 30 days before 2025-01-01, classified.
SELECT detail_id, operator_id, upper(trim(device_id)) AS device_id, plaza, lane,
       CAST(passed_at AS DATE) AS day,
       CASE WHEN passage_status = 1 THEN 1 ELSE 0 END AS outcome
FROM file_details
WHERE billing_status IS NOT NULL AND billing_status <> 2
  AND CAST(passed_at AS DATE) >= DATE '2024-12-02' AND CAST(passed_at AS DATE) < DATE '2025-01-01'
