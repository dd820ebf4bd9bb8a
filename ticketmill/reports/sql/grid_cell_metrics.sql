WITH placed AS (
    SELECT *, floor(latitude * 200)::INTEGER AS cell_y, floor(longitude * 200)::INTEGER AS cell_x,
           count(complaint_type) OVER (PARTITION BY cell_y, cell_x, complaint_type) AS type_count
    FROM {located_tickets}
)
SELECT cell_y, cell_x, count(*) AS ticket_count, count(*) FILTER (closed_at IS NULL) AS open_count,
       ceil(median(centihours)) / 100 AS median_hours,
       first(complaint_type ORDER BY type_count DESC, complaint_type) AS top_type
FROM placed
GROUP BY cell_y, cell_x
