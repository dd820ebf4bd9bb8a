WITH fetched AS {fetched_weather}
SELECT * FROM fetched
UNION ALL
SELECT * FROM stored_weather WHERE NOT EXISTS (FROM fetched)
