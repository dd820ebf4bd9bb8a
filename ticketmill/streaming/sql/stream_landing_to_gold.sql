WITH versions AS (
    SELECT file_path,
           try_cast(regexp_extract(record ->> 'unique_key', '^[ \t\n\v\f\r]*([+-]?\d+)[ \t\n\v\f\r]*$', 1) AS BIGINT)
               AS complaint_id,
           try_cast(regexp_extract(record ->> 'created_date', {time_pattern}) AS TIMESTAMP) AS created_at,
           try_cast(regexp_extract(record ->> 'resolution_action_updated_date', {time_pattern}) AS TIMESTAMP)
               AS last_updated_at,
           regexp_replace(trim(record ->> 'open_data_channel_type', ' '), '[ \t\n\v\f\r]+', ' ', 'g') AS channel
    FROM {dated_lines}
), stored_tickets AS (
    SELECT created_at,
           CASE WHEN lower(channel) NOT IN ('', 'n/a', 'unspecified', 'unknown')
                THEN array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(channel, ' ')], ' ')
           END AS intake_channel
    FROM versions
    WHERE complaint_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY complaint_id
        ORDER BY last_updated_at DESC NULLS LAST, file_path DESC, created_at DESC NULLS LAST,
                 intake_channel DESC NULLS LAST) = 1
)
SELECT * FROM {channel_trends}
