-- Ledger amounts in bins of 10 from 0 to 300; 300 falls in the last bin.
SELECT CAST(least(floor(CAST(amount AS DOUBLE) / 10), 29) AS INTEGER) AS bin,
       least(floor(CAST(amount AS DOUBLE) / 10), 29) * 10.0 AS bin_lo,
       least(floor(CAST(amount AS DOUBLE) / 10), 29) * 10.0 + 10 AS bin_hi,
       CAST(count(*) AS BIGINT) AS rows
FROM ledger WHERE amount IS NOT NULL AND amount >= 0 AND amount <= 300 GROUP BY 1, 2, 3
