WITH versions AS {prepare_versions}, opened AS (
    SELECT complaint_id, min(_ingested_at) AS seen_open_at
    FROM versions
    WHERE closed_at IS NULL AND complaint_id IS NOT NULL
    GROUP BY complaint_id
)
SELECT *,
       (SELECT min(_ingested_at)
        FROM versions
        WHERE complaint_id = opened.complaint_id AND closed_at IS NOT NULL
          AND _ingested_at > seen_open_at AND _ingested_at <= seen_open_at + INTERVAL 720 HOUR) AS seen_closed_at
FROM opened
