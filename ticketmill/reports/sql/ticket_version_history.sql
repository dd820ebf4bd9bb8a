WITH versions AS {versions_with_raw_row}, states AS (
    SELECT complaint_id, agency, complaint_type, status, closed_at, valid_from
    FROM (SELECT DISTINCT complaint_id, _ingested_at AS valid_from FROM versions) JOIN versions USING (complaint_id)
    WHERE _ingested_at <= valid_from
    QUALIFY row_number() OVER (
        PARTITION BY complaint_id, valid_from
        ORDER BY last_updated_at DESC NULLS LAST, _ingested_at DESC, raw._source_file DESC, raw.unique_key DESC) = 1
), periods AS (
    SELECT *
    FROM states
    QUALIFY (agency, complaint_type, status, closed_at) IS DISTINCT FROM
        lag((agency, complaint_type, status, closed_at)) OVER (PARTITION BY complaint_id ORDER BY valid_from)
)
SELECT complaint_id, (row_number() OVER w)::INTEGER AS version_no, * EXCLUDE (complaint_id),
       lead(valid_from) OVER w AS valid_to
FROM periods
WINDOW w AS (PARTITION BY complaint_id ORDER BY valid_from)
