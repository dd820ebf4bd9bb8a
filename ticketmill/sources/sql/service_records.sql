SELECT *, try_cast(regexp_extract(created_date, {time_pattern}) AS TIMESTAMP) AS created_at
FROM source_records
