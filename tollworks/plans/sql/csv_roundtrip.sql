-- The loaded CSV equals the subscriptions table.
SELECT * FROM subscriptions
