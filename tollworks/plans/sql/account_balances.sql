-- Each balance account's latest entry by posting order and the balance after it.
SELECT l.balance_id, l.subscription_id, l.entry_id, l.occurred_at,
       CAST(l.balance_before + CASE WHEN l.op_type IN (1, 50) THEN l.amount ELSE -l.amount END AS DECIMAL(18,2)) AS balance
FROM ledger l
WHERE l.entry_id = (SELECT max(entry_id) FROM ledger l2 WHERE l2.balance_id = l.balance_id)
