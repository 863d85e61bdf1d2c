-- Earliest and latest value and NULL count of the main date and time columns.
SELECT 'ledger' AS table_name, 'occurred_at' AS "column", min(occurred_at) AS earliest, max(occurred_at) AS latest,
       CAST(count(*) FILTER (WHERE occurred_at IS NULL) AS BIGINT) AS nulls FROM ledger
UNION ALL SELECT 'subscriptions', 'started_at', min(started_at), max(started_at), count(*) FILTER (WHERE started_at IS NULL) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'cancelled_at', min(cancelled_at), max(cancelled_at), count(*) FILTER (WHERE cancelled_at IS NULL) FROM subscriptions
UNION ALL SELECT 'message_passages', 'created_at', min(created_at), max(created_at), count(*) FILTER (WHERE created_at IS NULL) FROM message_passages
UNION ALL SELECT 'file_details', 'passed_at', min(passed_at), max(passed_at), count(*) FILTER (WHERE passed_at IS NULL) FROM file_details
UNION ALL SELECT 'file_details', 'received_at', min(received_at), max(received_at), count(*) FILTER (WHERE received_at IS NULL) FROM file_details
