WITH chains AS (
    SELECT r.subscription_id, r.started_at, max(m.cancelled_at) AS ended_at,
        bool_or(m.cancelled_at IS NULL OR m.cancelled_at >= TIMESTAMP '2025-01-01') AS living
    FROM subscriptions r JOIN subscriptions m
        ON m.started_at < TIMESTAMP '2025-01-01' AND (m.first_subscription_id = r.subscription_id OR m.subscription_id = r.subscription_id)
    WHERE r.origin_subscription_id IS NULL AND r.started_at >= TIMESTAMP '2014-01-01' AND r.started_at < TIMESTAMP '2025-01-01'
    GROUP BY r.subscription_id, r.started_at
), lived AS (
    SELECT CAST(date_trunc('month', started_at) AS DATE) AS entry_month, living,
        greatest(date_diff('month', started_at, ended_at), 0) AS months
    FROM chains
), spans AS (
    SELECT DISTINCT entry_month, unnest(range(date_diff('month', entry_month, DATE '2025-01-01') + 1)) AS months_since FROM lived
)
SELECT entry_month, CAST(months_since AS INTEGER) AS months_since, count(*) AS chains,
    count(*) FILTER (living OR months >= months_since) AS remaining,
    count(*) FILTER (living OR months >= months_since) / count(*) AS retention
FROM spans JOIN lived USING (entry_month) GROUP BY entry_month, months_since
