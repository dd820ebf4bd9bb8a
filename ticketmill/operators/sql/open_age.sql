SELECT complaint_id, age_hours AS open_age_hours FROM {measured_tickets} WHERE closed_at IS NULL
