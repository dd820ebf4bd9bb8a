SELECT *
FROM {versions_with_raw_row}
QUALIFY row_number() OVER (
    PARTITION BY complaint_id
    ORDER BY last_updated_at DESC NULLS LAST, _ingested_at DESC, raw._source_file DESC, raw.unique_key DESC,
             closed_at DESC, created_at DESC) = 1
