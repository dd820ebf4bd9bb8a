-- The winners that have an id, with their durations.
WITH stored_tickets AS (SELECT * FROM {winners_with_raw_row} WHERE complaint_id IS NOT NULL)
SELECT * FROM {measured_tickets}
