WITH per_chunk AS (
    SELECT run_id, chunk_no, count(row_id) AS records, max(created_at) AS newest
    FROM {day_chunks} JOIN extract_runs USING (run_id)
    LEFT JOIN {service_records} ON created_at > chunk_start AND created_at <= chunk_end AND published_at <= started_at
    GROUP BY ALL
)
SELECT run_id, resumed_from, count(chunk_no) AS chunk_count, coalesce(sum(records), 0)::BIGINT AS record_count,
       coalesce(sum(ceil(records / 50000)), 0)::BIGINT AS page_count, greatest(resumed_from, max(newest)) AS new_cursor
FROM {resume_points} LEFT JOIN per_chunk USING (run_id)
GROUP BY run_id, resumed_from
