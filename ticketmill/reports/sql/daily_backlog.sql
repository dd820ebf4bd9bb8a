SELECT agency, day::DATE AS date, count(*) FILTER (created_at::DATE = day) AS opened_count,
       count(*) FILTER (closed_at::DATE = day) AS closed_count,
       count(*) FILTER (created_at::DATE <= day AND (closed_at IS NULL OR closed_at::DATE > day)) AS backlog
FROM {measured_tickets}, range(DATE '2025-10-01', DATE '2026-12-15', INTERVAL 1 DAY) AS days(day)
WHERE created_at IS NOT NULL AND (closed_at IS NULL OR centihours IS NOT NULL)
GROUP BY agency, day
