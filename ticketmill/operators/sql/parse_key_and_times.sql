SELECT try_cast(regexp_extract(complaint_id, '^[ \t\n\v\f\r]*([+-]?\d+)[ \t\n\v\f\r]*$', 1) AS BIGINT) AS complaint_id,
       try_cast(regexp_extract(COLUMNS(['created_at', 'closed_at', 'last_updated_at']), {time_pattern}) AS TIMESTAMP),
       * EXCLUDE (complaint_id, created_at, closed_at, last_updated_at)
FROM {select_rename}
