WITH ranges AS (
    SELECT run_id, date_trunc('second', resumed_from) AS lower, date_trunc('second', started_at) AS upper
    FROM extract_runs JOIN {resume_points} USING (run_id)
), cuts AS (
    SELECT DISTINCT run_id, cut
    FROM ranges, unnest([lower, upper] || generate_series(date_trunc('day', lower), upper, INTERVAL 1 DAY)) AS t(cut)
    WHERE cut BETWEEN lower AND upper
)
SELECT run_id, (row_number() OVER w)::INTEGER AS chunk_no, cut AS chunk_start, lead(cut) OVER w AS chunk_end
FROM cuts
WINDOW w AS (PARTITION BY run_id ORDER BY cut)
QUALIFY chunk_end IS NOT NULL
