-- Tax-id digits, matching key and person flag per customer.
SELECT customer_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits, regexp_replace(regexp_replace(tax_id, '[^0-9]', '', 'g'), '^0+', '') AS tax_key, length(regexp_replace(tax_id, '[^0-9]', '', 'g')) <= 11 AS is_person FROM customers
