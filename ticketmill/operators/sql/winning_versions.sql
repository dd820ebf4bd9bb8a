SELECT * EXCLUDE (raw) FROM {winners_with_raw_row}
