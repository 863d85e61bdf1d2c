WITH entries AS (
    SELECT balance_id, entry_id, abs(balance_before - lag(balance_before + CASE WHEN op_type IN (1, 50) THEN amount ELSE -amount END)
        OVER (PARTITION BY balance_id ORDER BY entry_id)) AS difference
    FROM ledger
)
SELECT balance_id, count(*) AS entries, count(*) FILTER (difference > 0) AS breaks,
    min(entry_id) FILTER (difference > 0) AS first_break, coalesce(sum(difference), 0) AS gap
FROM entries GROUP BY balance_id
