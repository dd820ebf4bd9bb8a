SELECT count(*) - count(DISTINCT complaint_id) AS duplicate_count,
       count(*) FILTER (NOT _duration_valid) AS bounds_violation_count,
       max(_ingested_at) AS latest_ingested_at, count(*) AS total_rows
FROM {tickets_with_durations}
