WITH stored_tickets AS {prepare_versions}
SELECT _ingested_at, count(*) AS total_rows, count(*) - count(DISTINCT complaint_id) AS duplicate_count,
       count(*) FILTER (NOT _duration_valid) AS bounds_violation_count,
       duplicate_count = 0 AS passed, if(passed, total_rows, 0) AS published_rows
FROM {tickets_with_durations}
GROUP BY _ingested_at
