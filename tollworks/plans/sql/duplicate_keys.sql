-- Item ids in more than one message row: copies and distinct versions.
SELECT item_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (message_id, operator_code, created_at, operator_passage_id, resend_no, epoch_s, plaza, lane,
                            device_id, automatic, manual_reason, tag_read, ocr)) AS BIGINT) AS distinct_versions
FROM message_passages WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
