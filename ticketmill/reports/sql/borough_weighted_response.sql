SELECT coalesce(borough, 'Unspecified/Missing') AS borough, sum(closed_count)::BIGINT AS closed_count,
       weighted_avg(median_response_time_hours, closed_count) AS weighted_median_hours
FROM {borough_metrics}
GROUP BY 1
