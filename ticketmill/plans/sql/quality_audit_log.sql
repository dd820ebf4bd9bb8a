WITH runs AS (
    SELECT unnest([TIMESTAMP '2026-04-01', TIMESTAMP '2026-08-01', TIMESTAMP '2026-12-15']) AS run_at
), stored_tickets AS (
    SELECT *
    FROM runs JOIN {versions_with_raw_row} ON _ingested_at <= run_at
    QUALIFY row_number() OVER (
        PARTITION BY run_at, complaint_id
        ORDER BY last_updated_at DESC NULLS LAST, _ingested_at DESC, raw._source_file DESC, raw.unique_key DESC) = 1
)
SELECT run_at, count(_ingested_at) - count(DISTINCT complaint_id) AS duplicate_count,
       count(*) FILTER (NOT _duration_valid) AS bounds_violation_count,
       max(_ingested_at) AS latest_ingested_at, count(_ingested_at) AS total_rows
FROM runs LEFT JOIN {tickets_with_durations} USING (run_at)
GROUP BY run_at
HAVING duplicate_count = 0
