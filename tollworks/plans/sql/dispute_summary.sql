-- Disputes under review, approved and refused per year and month of opening.
SELECT CAST(year(disputed_at) AS INTEGER) AS year, CAST(month(disputed_at) AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE replace(lower(trim(dispute_status)), ' ', '_') = 'under_review') AS BIGINT) AS under_review,
       CAST(count(*) FILTER (WHERE replace(lower(trim(dispute_status)), ' ', '_') = 'approved') AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE replace(lower(trim(dispute_status)), ' ', '_') = 'refused') AS BIGINT) AS refused
FROM passage_links WHERE disputed_at IS NOT NULL GROUP BY 1, 2
