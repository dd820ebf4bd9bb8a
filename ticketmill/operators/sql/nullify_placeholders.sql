SELECT * EXCLUDE (_source_file), _source_file
FROM (
    SELECT complaint_id, created_at, closed_at, last_updated_at,
           nullif(regexp_replace(
               COLUMNS(* EXCLUDE (complaint_id, created_at, closed_at, last_updated_at, _ingested_at)),
               '^(n/a|unspecified|unknown)$', '', 'i'), ''),
           _ingested_at
    FROM {collapse_whitespace}
)
