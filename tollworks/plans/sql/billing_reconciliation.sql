WITH operators AS (SELECT DISTINCT operator_code, operator_id FROM lanes),
passages AS (
    SELECT 'message' AS feed, concat(operator_code, ':', operator_passage_id) AS passage, any_value(operator_id) AS operator_id,
        CAST(date_trunc('month', to_timestamp(min(epoch_s)) AT TIME ZONE 'UTC') AS DATE) AS month, true AS due
    FROM message_passages LEFT JOIN operators USING (operator_code) GROUP BY operator_code, operator_passage_id
    UNION ALL
    SELECT 'file', CAST(detail_id AS VARCHAR), operator_id, CAST(date_trunc('month', passed_at) AS DATE),
        billing_status IS DISTINCT FROM 2
    FROM file_details
), transactions AS (
    SELECT DISTINCT 'message' AS feed, concat(operator_code, ':', operator_passage_id) AS passage, transaction_id, amount
    FROM message_passages JOIN passage_links USING (item_id)
    UNION ALL
    SELECT 'file', CAST(detail_id AS VARCHAR), transaction_id, amount FROM passage_links WHERE detail_id IS NOT NULL
), billed AS (
    SELECT feed, passage, count(*) AS times, sum(amount) AS amount, sum(amount) - arg_min(amount, transaction_id) AS excess
    FROM transactions GROUP BY feed, passage
)
SELECT feed, operator_id, month, count(*) AS passages,
    count(*) FILTER (times IS NULL AND NOT due) AS not_due, count(*) FILTER (times IS NULL AND due) AS unbilled,
    count(*) FILTER (times = 1) AS billed_once, count(*) FILTER (times > 1) AS billed_repeatedly,
    coalesce(sum(amount), 0) AS amount, coalesce(sum(excess), 0) AS excess
FROM passages LEFT JOIN billed USING (feed, passage) GROUP BY feed, operator_id, month
