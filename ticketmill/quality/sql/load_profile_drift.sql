WITH loads AS (
    SELECT _ingested_at, count(*) AS row_count,
           count(*) - count(COLUMNS(* EXCLUDE (status, _ingested_at, _source_file)))
    FROM {prepare_versions}
    GROUP BY _ingested_at
), compared AS (
    SELECT *, sum(row_count) OVER earlier AS rows_before, sum(missing_count) OVER earlier AS missing_before
    FROM (UNPIVOT loads ON COLUMNS(* EXCLUDE (_ingested_at, row_count)) INTO NAME column_name VALUE missing_count)
    WINDOW earlier AS (PARTITION BY column_name ORDER BY _ingested_at ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT _ingested_at, column_name, row_count, missing_count, missing_before / rows_before AS usual_share,
       coalesce(missing_count / row_count - usual_share
                > greatest(0.01, 4 * sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / rows_before))), false) AS drifted
FROM (SELECT *, (missing_count + missing_before) / (row_count + rows_before) AS pooled FROM compared)
