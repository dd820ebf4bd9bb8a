SELECT unique_key AS complaint_id, created_date AS created_at, closed_date AS closed_at,
       resolution_action_updated_date AS last_updated_at, agency, agency_name, complaint_type,
       descriptor AS description, borough, status, open_data_channel_type AS intake_channel,
       incident_address, city, _ingested_at, _source_file
FROM bronze_complaints
