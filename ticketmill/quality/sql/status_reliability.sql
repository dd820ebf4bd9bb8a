WITH versions AS (
    SELECT agency, closed_at, lower(regexp_replace(trim(raw.status, ' '), '[ \t\n\v\f\r]+', ' ', 'g')) AS tidied,
           CASE WHEN tidied NOT IN ('', 'n/a', 'unspecified', 'unknown') THEN tidied END AS raw_status
    FROM {versions_with_raw_row}
)
SELECT agency, raw_status, count(*) AS version_count, count(closed_at) AS closed_count,
       count(*) FILTER (raw_status = 'closed' AND closed_at IS NULL
                        OR closed_at IS NOT NULL AND raw_status IS DISTINCT FROM 'closed') AS mismatch_count
FROM versions
GROUP BY ALL
