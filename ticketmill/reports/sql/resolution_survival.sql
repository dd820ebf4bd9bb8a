WITH ages AS (
    SELECT agency, coalesce(closed_at <= TIMESTAMP '2026-12-15', false) AS is_closure,
           date_sub('day', created_at, if(is_closure, closed_at, TIMESTAMP '2026-12-15'))::INTEGER AS age_days
    FROM stored_tickets
    WHERE created_at <= TIMESTAMP '2026-12-15' AND (closed_at IS NULL OR closed_at >= created_at)
), steps AS (
    SELECT agency, age_days, at_risk, count(*) AS closed_count
    FROM (SELECT *, count(*) OVER (PARTITION BY agency ORDER BY age_days DESC) AS at_risk FROM ages)
    WHERE is_closure
    GROUP BY ALL
)
SELECT *, product(1 - closed_count / at_risk) OVER (PARTITION BY agency ORDER BY age_days) AS still_open_share
FROM steps
