WITH flows AS (
    SELECT agency,
           count(*) FILTER (closed_at IS NULL OR closed_at > TIMESTAMP '2026-12-15') AS open_count,
           count(*) FILTER (created_at > TIMESTAMP '2026-11-17') AS recently_opened,
           count(*) FILTER (closed_at > TIMESTAMP '2026-11-17' AND closed_at <= TIMESTAMP '2026-12-15')
               AS recently_closed
    FROM {tickets_with_durations}
    WHERE created_at <= TIMESTAMP '2026-12-15' AND _duration_valid
    GROUP BY agency
)
SELECT *, open_count * 28 / nullif(recently_closed, 0) AS days_of_work,
       CASE WHEN open_count = 0 THEN 0
            WHEN recently_closed > recently_opened THEN open_count * 28 / (recently_closed - recently_opened)
       END AS days_to_clear
FROM flows
