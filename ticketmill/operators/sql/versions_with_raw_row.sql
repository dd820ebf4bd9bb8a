-- Every cleaned version, with the bronze row that it came from as "raw".
WITH cleaned AS (
    SELECT b AS raw,
           try_cast(regexp_extract(COLUMNS('^(created|closed|resolution_action_updated)_date$'), {time_pattern})
                    AS TIMESTAMP),
           nullif(regexp_replace(
               regexp_replace(
                   trim(COLUMNS(['unique_key', 'agency', 'agency_name', 'complaint_type', 'descriptor', 'borough',
                                 'status', 'open_data_channel_type', 'incident_address', 'city', '_source_file']), ' '),
                   '[ \t\n\v\f\r]+', ' ', 'g'),
               '^(n/a|unspecified|unknown)$', '', 'i'), '')
    FROM bronze_complaints AS b
)
SELECT try_cast(regexp_extract(unique_key, '^ ?([+-]?\d+) ?$', 1) AS BIGINT) AS complaint_id,
       created_date AS created_at, closed_date AS closed_at, resolution_action_updated_date AS last_updated_at,
       upper(agency) AS agency, agency_name, complaint_type, descriptor AS description,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(borough, ' ')], ' ') AS borough,
       CASE WHEN closed_date IS NOT NULL THEN 'Closed' ELSE coalesce(status, 'Open') END AS status,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(open_data_channel_type, ' ')], ' ')
           AS intake_channel,
       incident_address,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(city, ' ')], ' ') AS city,
       raw._ingested_at, _source_file, raw
FROM cleaned
