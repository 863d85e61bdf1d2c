SELECT subscription_id, plan, waiver_text
FROM subscriptions
WHERE (lower(waiver_text) LIKE '%isencao%' OR lower(waiver_text) LIKE '%isenção%' OR lower(waiver_text) LIKE '%isen%'
    OR lower(waiver_text) LIKE '%insen%' OR lower(waiver_text) LIKE '%vitalicio%' OR lower(waiver_text) LIKE '%vitalíci%')
  AND (lower(plan) LIKE '%monthly%' OR lower(plan) LIKE 'flex' OR lower(plan) LIKE 'digital')
