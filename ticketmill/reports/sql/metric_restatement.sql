WITH earlier AS (SELECT * FROM bronze_complaints WHERE _ingested_at < TIMESTAMP '2026-06-01'), views AS (
    SELECT true AS is_then, * FROM (WITH bronze_complaints AS (FROM earlier) SELECT * FROM {current_tickets})
    UNION ALL
    SELECT false, * FROM {current_tickets}
)
SELECT agency, date_trunc('month', closed_at)::TIMESTAMP AS month,
       count(*) FILTER (is_then) AS closed_then, count(*) FILTER (NOT is_then) AS closed_now,
       ceil(median(centihours) FILTER (is_then)) / 100 AS median_hours_then,
       ceil(median(centihours) FILTER (NOT is_then)) / 100 AS median_hours_now
FROM views
WHERE closed_at < TIMESTAMP '2026-06-01'
GROUP BY agency, month
