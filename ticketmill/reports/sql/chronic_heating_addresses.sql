WITH addresses AS (
    SELECT borough, incident_address, count(DISTINCT date) AS day_count, count(*) AS ticket_count,
           count(*) FILTER (closed_at IS NULL) AS open_count
    FROM {heating_tickets}
    WHERE incident_address IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT borough,
       (row_number() OVER (PARTITION BY borough ORDER BY day_count DESC, ticket_count DESC, incident_address))::INTEGER
           AS rank_no,
       * EXCLUDE (borough)
FROM addresses
QUALIFY rank_no <= 20
