SELECT * EXCLUDE (_source_file), _source_file
FROM (
    SELECT complaint_id, created_at, closed_at, last_updated_at,
           regexp_replace(
               trim(COLUMNS(* EXCLUDE (complaint_id, created_at, closed_at, last_updated_at, _ingested_at)), ' '),
               '[ \t\n\v\f\r]+', ' ', 'g'),
           _ingested_at
    FROM {select_rename}
)
