-- Summary statistics of amount and balance_before per operation type.
WITH v AS (
  SELECT op_type, 'amount' AS "column", CAST(amount AS DOUBLE) AS value FROM ledger
  UNION ALL SELECT op_type, 'balance_before', CAST(balance_before AS DOUBLE) FROM ledger
)
SELECT op_type, "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM v GROUP BY 1, 2
