WITH good_loads AS (
    FROM bronze_complaints WHERE _ingested_at < TIMESTAMP '2026-11-09' OR _ingested_at >= TIMESTAMP '2026-11-23'
), repaired AS (
    WITH bronze_complaints AS (FROM good_loads) FROM {silver_rows}
)
SELECT complaint_id,
       CASE WHEN started._ingested_at < TIMESTAMP '2026-11-09' OR started._ingested_at >= TIMESTAMP '2026-11-23' THEN 'kept'
            WHEN repaired._ingested_at IS NOT NULL THEN 'restored' ELSE 'deleted' END AS outcome,
       repaired.* EXCLUDE (complaint_id)
FROM {current_tickets} AS started LEFT JOIN repaired USING (complaint_id)
