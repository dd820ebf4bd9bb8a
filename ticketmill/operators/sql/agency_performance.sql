SELECT agency, complaint_type, month, coalesce(closed_count, 0) AS closed_count, median_response_time_hours,
       p90_response_hours, coalesce(open_count, 0) AS open_count, median_open_age_hours
FROM {closed_monthly_stats} FULL JOIN {open_backlog} USING (agency, complaint_type)
