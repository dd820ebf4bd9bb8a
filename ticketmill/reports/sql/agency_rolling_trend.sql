WITH timed AS {timed_tickets}
SELECT g.agency, g.month, count(*) FILTER (t.month = g.month) AS timed_count,
       ceil(median(centihours) FILTER (t.month = g.month)) / 100 AS median_hours,
       ceil(median(centihours) FILTER (t.month = g.month - INTERVAL 1 MONTH)) / 100 AS previous_median_hours,
       ceil(median(centihours)) / 100 AS rolling_median_hours
FROM (SELECT DISTINCT agency, month FROM timed) AS g
JOIN timed AS t ON t.agency IS NOT DISTINCT FROM g.agency AND t.month BETWEEN g.month - INTERVAL 2 MONTH AND g.month
GROUP BY g.agency, g.month
