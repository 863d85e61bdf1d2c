-- Concession lanes with operator, group and state.
SELECT DISTINCT lane_id, operator_id, legal_name, coalesce(group_name, 'no group') AS group_name, state FROM lanes WHERE partner_type = 'concession'
