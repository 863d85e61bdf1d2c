-- Per column of customers: position, type, rows, NULLs and NULL percentage.
WITH c AS (SELECT * FROM customers), n AS (SELECT count(*) AS rows FROM c)
SELECT "column", CAST(position AS INTEGER) AS position, data_type, CAST(rows AS BIGINT) AS rows,
       CAST(nulls AS BIGINT) AS nulls, nulls * 100.0 / rows AS null_pct
FROM (VALUES
  ('customer_id', 1, 'bigint'), ('tax_id', 2, 'string'), ('birth_date', 3, 'date'), ('sex_code', 4, 'int'),
  ('marital_code', 5, 'int'), ('state', 6, 'string'), ('is_person', 7, 'boolean'), ('income_band', 8, 'string'),
  ('occupation', 9, 'string'), ('tax_status', 10, 'string'), ('postcode', 11, 'string'),
  ('created_at', 12, 'timestamp_ntz')) AS v("column", position, data_type)
JOIN (
  SELECT 'customer_id' AS "column", count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM c
  UNION ALL SELECT 'tax_id', count(*) FILTER (WHERE tax_id IS NULL) FROM c
  UNION ALL SELECT 'birth_date', count(*) FILTER (WHERE birth_date IS NULL) FROM c
  UNION ALL SELECT 'sex_code', count(*) FILTER (WHERE sex_code IS NULL) FROM c
  UNION ALL SELECT 'marital_code', count(*) FILTER (WHERE marital_code IS NULL) FROM c
  UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL) FROM c
  UNION ALL SELECT 'is_person', count(*) FILTER (WHERE is_person IS NULL) FROM c
  UNION ALL SELECT 'income_band', count(*) FILTER (WHERE income_band IS NULL) FROM c
  UNION ALL SELECT 'occupation', count(*) FILTER (WHERE occupation IS NULL) FROM c
  UNION ALL SELECT 'tax_status', count(*) FILTER (WHERE tax_status IS NULL) FROM c
  UNION ALL SELECT 'postcode', count(*) FILTER (WHERE postcode IS NULL) FROM c
  UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM c
) k USING ("column") CROSS JOIN n
