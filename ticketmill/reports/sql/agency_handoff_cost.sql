WITH hands AS (
    SELECT complaint_id, count(DISTINCT lower(trim(regexp_replace(agency, '[\s\v\xA0]+', ' ', 'g'), ' '))) > 1 AS handed
    FROM {prepare_versions} GROUP BY complaint_id
)
SELECT agency,
       count(*) FILTER (NOT handed) AS direct_count, count(*) FILTER (handed) AS handed_count,
       ceil(median(centihours) FILTER (NOT handed)) / 100 AS direct_median_hours,
       ceil(median(centihours) FILTER (handed)) / 100 AS handed_median_hours
FROM {current_tickets} JOIN hands USING (complaint_id)
WHERE closed_at IS NOT NULL
GROUP BY agency
