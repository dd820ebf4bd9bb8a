-- The tickets with their duration in seconds, their valid duration in hundredths of an hour, and their age.
SELECT *,
       date_diff('second', date_trunc('second', created_at), date_trunc('second', closed_at)) AS seconds,
       CASE WHEN seconds BETWEEN 0 AND 157788000 THEN (seconds + 18) // 36 END AS centihours,
       date_sub('hour', created_at, TIMESTAMP '2026-12-15') AS age_hours
FROM stored_tickets
