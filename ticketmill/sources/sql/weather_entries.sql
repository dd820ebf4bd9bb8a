SELECT request_id, attempt, day_index::INTEGER AS day_index, name AS variable_name,
       try_cast(regexp_extract(day, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       CASE WHEN json_type(entry) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN entry::DOUBLE END AS reading
FROM (
    SELECT request_id, attempt, name, unnest(range(len(days))) AS day_index, unnest(days) AS day,
           unnest(entries[:len(days)]) AS entry
    FROM {weather_arrays}
)
