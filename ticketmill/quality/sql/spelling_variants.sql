WITH spellings AS (
    SELECT column_name, value, count(*) AS n
    FROM stored_tickets UNPIVOT (value FOR column_name IN (agency, complaint_type, borough, intake_channel, city))
    GROUP BY ALL
)
SELECT column_name, lower(trim(regexp_replace(value, '[ \t\n\v\f\r\xA0]+', ' ', 'g'), ' ')) AS folded,
       count(*) AS spelling_count, sum(n)::BIGINT AS ticket_count,
       first(value ORDER BY n DESC, value) AS usual_spelling, (sum(n) - max(n))::BIGINT AS other_count
FROM spellings
GROUP BY column_name, folded
HAVING count(*) >= 2
