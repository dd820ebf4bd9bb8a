-- File names are not known here. They only matter if the service holds a ticket twice with one update time.
WITH bronze_complaints AS (
    SELECT *, TIMESTAMP '2026-12-15' AS _ingested_at, 'page' AS _source_file FROM {backfill_records}
), stored_tickets AS {winning_versions}, stored_weather AS {fetched_weather}, written AS (
    SELECT 1 AS stage, 'bronze_complaints' AS table_name, count(*) AS row_count, count(*) AS tickets
    FROM bronze_complaints
    UNION ALL SELECT 2, 'quality_checks', 1, count(*) FROM stored_tickets
    UNION ALL SELECT 2, 'silver_complaints', count(*), count(*) FROM stored_tickets
    UNION ALL SELECT 2, 'gold_agency_performance', count(*), coalesce(sum(closed_count), 0) FROM {agency_performance}
    UNION ALL SELECT 2, 'gold_borough_metrics', count(*), coalesce(sum(closed_count + open_count), 0)
              FROM {borough_metrics}
    UNION ALL SELECT 3, 'weather_daily', count(*), NULL FROM stored_weather
    UNION ALL SELECT 3, 'gold_weather_date', count(*), coalesce(sum(complaint_count), 0) FROM {weather_daily_volume}
    UNION ALL SELECT 3, 'gold_channel_trends', count(*), coalesce(sum(complaint_count), 0) FROM {channel_trends}
)
SELECT table_name, row_count, tickets::BIGINT AS tickets
FROM written
WHERE stage <= CASE WHEN EXISTS (FROM stored_tickets WHERE complaint_id IS NULL) THEN 1
                    WHEN NOT EXISTS (FROM stored_weather) THEN 2
                    ELSE 3 END
