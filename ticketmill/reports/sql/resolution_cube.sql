SELECT ['agency_borough', 'agency', 'borough', 'all'][grouping(agency, borough) + 1] AS grain, agency, borough,
       count(*) AS timed_count, ceil(median(centihours)) / 100 AS median_hours,
       list(centihours ORDER BY centihours)[(count(*) * 90 + 99) // 100] / 100 AS p90_hours,
       list(centihours ORDER BY centihours)[(count(*) * 99 + 99) // 100] / 100 AS p99_hours
FROM {timed_tickets}
GROUP BY CUBE (agency, borough)
HAVING count(*) > 0
