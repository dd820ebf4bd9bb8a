SELECT *, date_trunc('month', closed_at)::TIMESTAMP AS month FROM {measured_tickets} WHERE centihours IS NOT NULL
