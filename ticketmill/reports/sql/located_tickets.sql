SELECT * FROM {current_tickets} JOIN {location_recovery} USING (complaint_id) WHERE origin <> 'none'
