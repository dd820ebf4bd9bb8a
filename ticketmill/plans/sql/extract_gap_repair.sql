SELECT unique_key, created_at
FROM {backfill_records} ANTI JOIN {dated_lines} ON trim(unique_key, ' ') = trim(record ->> 'unique_key', ' ')
