SELECT CASE WHEN _ingested_at >= TIMESTAMP '2026-09-01' OR complaint_id IS NULL OR row_number() OVER (
                PARTITION BY complaint_id, _ingested_at < TIMESTAMP '2026-09-01'
                ORDER BY last_updated_at DESC NULLS LAST, _ingested_at DESC, raw._source_file DESC, raw.unique_key DESC) = 1
            THEN 'bronze' ELSE 'archive' END AS stored_in,
       raw.unique_key, raw.closed_date, raw.resolution_action_updated_date, raw.resolution_description,
       _ingested_at, raw._source_file
FROM {versions_with_raw_row}
