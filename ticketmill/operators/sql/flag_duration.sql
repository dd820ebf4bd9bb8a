SELECT complaint_id, _duration_valid FROM {tickets_with_durations}
