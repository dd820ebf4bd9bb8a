WITH stored_tickets AS {winning_versions}
SELECT * FROM {tickets_with_durations}
