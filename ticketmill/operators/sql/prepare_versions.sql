SELECT * EXCLUDE (raw) FROM {versions_with_raw_row}
