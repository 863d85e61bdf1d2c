-- Segment for the run month of 2025-01-01 (December 2024): co-brand when billed as co-brand.
SELECT s.subscription_id,
       CASE WHEN EXISTS (SELECT 1 FROM active_base a
                         WHERE a.subscription_id = s.subscription_id AND a.cobrand_billed = 1
                           AND a.active_on >= DATE '2024-12-01' AND a.active_on < DATE '2025-01-01')
            THEN 'cobrand' ELSE lower(trim(s.segment)) END AS segment
FROM subscriptions s
