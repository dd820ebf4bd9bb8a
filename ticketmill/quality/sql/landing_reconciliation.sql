WITH landed AS (
    SELECT try_cast(regexp_extract(record ->> 'created_date', {time_pattern}) AS TIMESTAMP)::DATE AS created_day,
           trim(record ->> 'unique_key', ' ') AS ticket_key
    FROM {dated_lines}
    WHERE record IS NOT NULL
), sides AS (
    SELECT true AS is_landed, * FROM landed
    UNION ALL
    SELECT false, created_at::DATE, trim(unique_key, ' ') FROM {backfill_records}
), marked AS (
    SELECT *, EXISTS (FROM landed WHERE landed.ticket_key = sides.ticket_key) AS key_landed FROM sides
)
SELECT created_day, count(*) FILTER (NOT is_landed) AS expected_count, count(*) FILTER (is_landed) AS landed_count,
       count(DISTINCT ticket_key) FILTER (is_landed) AS landed_keys,
       count(*) FILTER (NOT is_landed AND NOT key_landed) AS missing_count,
       landed_count >= expected_count AS enough_rows
FROM marked
GROUP BY created_day
