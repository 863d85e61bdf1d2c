SELECT subscription_id, tag_id, device_id
FROM subscriptions
WHERE (cancelled_at IS NULL OR cancelled_at >= TIMESTAMP '2025-01-01')
  AND upper(trim(device_id)) NOT IN (SELECT upper(trim(old_device_id)) FROM replacement_history)
