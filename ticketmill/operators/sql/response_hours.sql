SELECT complaint_id, response_time_hours FROM {tickets_with_durations}
