-- Rounding goes through text so that a reading such as 2.675 counts as a half.
SELECT date,
       round(COLUMNS('^temperature_2m_.*')::VARCHAR::DECIMAL(28, 18), 2)::DOUBLE,
       coalesce(complaint_count, 0) AS complaint_count
FROM stored_weather LEFT JOIN {daily_category_counts} USING (date)
