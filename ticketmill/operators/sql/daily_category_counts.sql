SELECT date, count(*) AS complaint_count FROM {heating_tickets} WHERE date IS NOT NULL GROUP BY date
