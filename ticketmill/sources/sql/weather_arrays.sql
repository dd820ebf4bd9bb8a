-- One row for each array in the daily object of a well-formed reply, "time" among them.
WITH replies AS (
    SELECT request_id, attempt, try_cast(body AS JSON) -> 'daily' AS daily FROM weather_replies WHERE http_status = 200
), arrays AS (
    SELECT request_id, attempt, name, json_extract(daily -> name, '$[*]') AS entries,
           json_extract_string(daily, '$.time[*]') AS days
    FROM replies, unnest(json_keys(daily)) AS t(name)
    WHERE json_type(daily -> 'time') = 'ARRAY' AND json_type(daily -> name) = 'ARRAY'
)
SELECT * FROM arrays QUALIFY min(len(entries)) OVER (PARTITION BY request_id, attempt) = len(days)
