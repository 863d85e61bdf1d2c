-- Frequencies and shares of vehicle_class, values as stored, NULL included.
SELECT vehicle_class AS value, CAST(count(*) AS BIGINT) AS rows, count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM subscriptions GROUP BY vehicle_class
