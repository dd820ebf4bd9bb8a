SELECT max(_ingested_at) AS latest_ingested_at, count(*) AS total_rows FROM stored_tickets
