SELECT DISTINCT complaint_id, last_updated_at, closed_at, status FROM {prepare_versions} WHERE complaint_id IS NOT NULL
