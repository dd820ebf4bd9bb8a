SELECT agency, date_trunc('month', created_at)::TIMESTAMP AS month, horizon_days, count(*) AS eligible_count,
       count(*) FILTER (closed_at <= created_at + to_days(horizon_days)) AS closed_count,
       closed_count / eligible_count AS closed_share
FROM stored_tickets, unnest([1, 7, 30]) AS horizons(horizon_days)
WHERE created_at + to_days(horizon_days) <= TIMESTAMP '2026-12-15' AND (closed_at IS NULL OR closed_at >= created_at)
GROUP BY agency, month, horizon_days
