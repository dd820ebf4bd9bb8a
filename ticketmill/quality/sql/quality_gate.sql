WITH stored_tickets AS {winning_versions}
SELECT *, duplicate_count = 0 AS passed FROM {ticket_checks}
