WITH source AS (
    SELECT trim(unique_key, ' ') AS ticket_key,
           try_cast(regexp_extract(closed_date, {time_pattern}) AS TIMESTAMP) AS source_closed_at
    FROM source_records
    QUALIFY row_number() OVER (PARTITION BY ticket_key ORDER BY row_id DESC) = 1
), landed AS (
    SELECT trim(record ->> 'unique_key', ' ') AS ticket_key,
           try_cast(regexp_extract(record ->> 'closed_date', {time_pattern}) AS TIMESTAMP) AS landed_closed_at
    FROM {dated_lines}
    WHERE ticket_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_key ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT ticket_key,
       CASE WHEN landed.ticket_key IS NULL THEN 'missing'
            WHEN source.ticket_key IS NULL THEN 'withdrawn'
            WHEN source_closed_at IS DISTINCT FROM landed_closed_at THEN 'outdated' END AS finding,
       source_closed_at, landed_closed_at
FROM source FULL JOIN landed USING (ticket_key)
WHERE finding IS NOT NULL
