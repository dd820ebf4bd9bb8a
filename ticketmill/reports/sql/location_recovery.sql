WITH read AS (
    SELECT complaint_id,
           [try_cast(regexp_extract(trim(degrees, ' '), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
            FOR degrees IN [raw.longitude, raw.latitude]] AS stated,
           [if(json_type(degrees) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), degrees::DOUBLE, NULL)
            FOR degrees IN json_extract(try_cast(raw.location AS JSON), '$.coordinates[*]')] AS nested,
           regexp_extract(trim(raw.community_board, ' '), '(?s)^([^ ]*) ?(.*)$', ['number', 'rest']) AS board
    FROM {current_tickets}
), chosen AS (
    SELECT *,
           CASE WHEN abs(stated[1]) <= 180 AND abs(stated[2]) <= 90 AND stated <> [0, 0] THEN 'fields'
                WHEN abs(nested[1]) <= 180 AND abs(nested[2]) <= 90 AND nested <> [0, 0] AND len(nested) = 2
                THEN 'location' ELSE 'none' END AS origin,
           CASE origin WHEN 'fields' THEN stated WHEN 'location' THEN nested END AS point,
           regexp_replace(trim(board.rest, ' '), '[ \t\n\v\f\r]+', ' ', 'g') AS rest
    FROM read
)
SELECT complaint_id, point[2] AS latitude, point[1] AS longitude, origin,
       nullif(try_cast(regexp_extract(board.number, '^\d\d?$') AS INTEGER), 0) AS board_no,
       CASE WHEN lower(rest) NOT IN ('', 'n/a', 'unspecified', 'unknown')
            THEN array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(rest, ' ')], ' ')
       END AS board_borough
FROM chosen
