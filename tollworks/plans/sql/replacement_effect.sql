WITH message AS (
    SELECT DISTINCT item_id, upper(trim(device_id)) AS device, CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day,
        CASE WHEN automatic = 1 OR tag_read = 1 OR ocr = 1 OR manual_reason = 6 THEN 0
             WHEN automatic = 0 AND tag_read = 0 AND ocr = 0 AND manual_reason = 2 THEN 1 ELSE 2 END AS failed
    FROM message_passages WHERE resend_no = 0
), reads AS (
    SELECT device, day, failed FROM message WHERE failed < 2
    UNION ALL
    SELECT upper(trim(device_id)), CAST(passed_at AS DATE), CASE WHEN passage_status = 1 THEN 1 ELSE 0 END
    FROM file_details WHERE billing_status <> 2
), swaps AS (
    SELECT DISTINCT subscription_id, replaced_on, upper(trim(old_device_id)) AS old_device_id,
        upper(trim(new_device_id)) AS new_device_id
    FROM replacement_history
), counted AS (
    SELECT s.*,
        (SELECT count(*) FROM reads WHERE device = old_device_id AND device <> '' AND day >= replaced_on - 30 AND day < replaced_on) AS reads_before,
        (SELECT coalesce(sum(failed), 0) FROM reads WHERE device = old_device_id AND device <> '' AND day >= replaced_on - 30 AND day < replaced_on) AS failures_before,
        (SELECT count(*) FROM reads WHERE device = new_device_id AND device <> '' AND day >= replaced_on AND day < replaced_on + 30) AS reads_after,
        (SELECT coalesce(sum(failed), 0) FROM reads WHERE device = new_device_id AND device <> '' AND day >= replaced_on AND day < replaced_on + 30) AS failures_after
    FROM swaps s
)
SELECT subscription_id, replaced_on, old_device_id, new_device_id,
    reads_before, CAST(failures_before AS BIGINT) AS failures_before, failures_before / nullif(reads_before, 0) AS rate_before,
    reads_after, CAST(failures_after AS BIGINT) AS failures_after, failures_after / nullif(reads_after, 0) AS rate_after,
    failures_after / nullif(reads_after, 0) - failures_before / nullif(reads_before, 0) AS change
FROM counted
