-- Every raw passage row with its first failing check, or NULL.
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, message_id, operator_code, created_at, operator_passage_id,
                               resend_no, epoch_s, plaza, lane, device_id, automatic, manual_reason, tag_read, ocr) AS copy_no
  FROM message_passages
)
SELECT 'message' AS feed, item_id AS id,
       CASE WHEN device_id IS NULL OR trim(device_id) = '' THEN 'null_device'
            WHEN coalesce(automatic NOT IN (0, 1), true) OR coalesce(tag_read NOT IN (0, 1), true)
                 OR coalesce(ocr NOT IN (0, 1), true) THEN 'bad_flag'
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN created_at > TIMESTAMP '1970-01-01' + to_seconds(epoch_s) + INTERVAL 7 DAY THEN 'late'
       END AS reason
FROM m
UNION ALL
SELECT 'file', detail_id,
       CASE WHEN device_id IS NULL OR trim(device_id) = '' THEN 'null_device'
            WHEN passage_status IS NULL THEN 'bad_flag'
            WHEN received_at > passed_at + INTERVAL 7 DAY THEN 'late' END
FROM file_details
