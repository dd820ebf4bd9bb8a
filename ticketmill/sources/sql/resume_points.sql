SELECT run_id,
       CASE WHEN cursor_max_created IS NOT NULL AND cursor_start_date = start_date THEN cursor_max_created
            ELSE start_date END AS resumed_from
FROM extract_runs
