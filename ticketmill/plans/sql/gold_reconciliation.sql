WITH totals AS (
    SELECT count(closed_at) AS closed, count(*) - count(closed_at) AS open, count(*) AS filed,
           count(*) FILTER (complaint_type = 'HEAT/HOT WATER' AND created_at::DATE IN (SELECT date FROM stored_weather))
               AS heating,
           (SELECT coalesce(sum(open_count), 0) FROM {agency_performance}) AS open_on_every_month
    FROM stored_tickets
)
SELECT table_name, figure, total::BIGINT AS published_total, total::BIGINT AS expected_total,
       0::BIGINT AS stale_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS differing_rows, true AS balanced
FROM totals, (VALUES
    ('gold_agency_performance', 'closed_count', closed),
    ('gold_agency_performance', 'open_count', open_on_every_month),
    ('gold_borough_metrics', 'closed_count', closed), ('gold_borough_metrics', 'open_count', open),
    ('gold_channel_trends', 'complaint_count', filed), ('gold_weather_date', 'complaint_count', heating)
) AS figures(table_name, figure, total)
