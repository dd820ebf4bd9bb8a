SELECT borough, count(*) AS timed_count, count(*) FILTER (centihours > benchmark) AS slower_count,
       count(*) FILTER (centihours < benchmark) AS faster_count, slower_count / timed_count AS slower_share
FROM (SELECT *, median(centihours) OVER (PARTITION BY complaint_type) AS benchmark FROM {timed_tickets})
GROUP BY borough
