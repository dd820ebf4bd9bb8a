WITH stored_tickets AS {prepare_versions}
SELECT * FROM {ticket_checks}
