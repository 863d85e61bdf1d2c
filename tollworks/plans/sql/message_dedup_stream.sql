-- One row per item id; redeliveries repeat every value, so distinct rows are the target.
SELECT DISTINCT * FROM message_passages
