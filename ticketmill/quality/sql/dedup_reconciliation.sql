SELECT coalesce(sum(n), 0)::BIGINT AS rows_before, count(*) AS rows_after, rows_before - rows_after AS rows_collapsed,
       count(*) FILTER (n > 1) AS repeated_ids, coalesce(max(n), 0) AS max_versions,
       coalesce(max(n) FILTER (complaint_id IS NULL), 0) AS null_id_rows
FROM (SELECT complaint_id, count(*) AS n FROM {prepare_versions} GROUP BY complaint_id)
