SELECT rows_collapsed AS duplicate_count FROM {dedup_reconciliation}
