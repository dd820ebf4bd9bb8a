SELECT date_trunc('month', created_at)::DATE AS created_month, count(*) AS ticket_count,
       count(closed_at) AS closed_count, min(complaint_id) AS min_id, max(complaint_id) AS max_id,
       max(_ingested_at) AS latest_ingested_at
FROM stored_tickets
GROUP BY ALL
