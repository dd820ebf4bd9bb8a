WITH compared AS (
    SELECT complaint_id, s.complaint_id IS NULL AS is_new,
           concat_ws(',',
               if(w.created_at IS DISTINCT FROM s.created_at, 'created_at', NULL),
               if(w.closed_at IS DISTINCT FROM s.closed_at, 'closed_at', NULL),
               if(w.last_updated_at IS DISTINCT FROM s.last_updated_at, 'last_updated_at', NULL),
               if(w.agency IS DISTINCT FROM s.agency, 'agency', NULL),
               if(w.agency_name IS DISTINCT FROM s.agency_name, 'agency_name', NULL),
               if(w.complaint_type IS DISTINCT FROM s.complaint_type, 'complaint_type', NULL),
               if(w.description IS DISTINCT FROM s.description, 'description', NULL),
               if(w.borough IS DISTINCT FROM s.borough, 'borough', NULL),
               if(w.status IS DISTINCT FROM s.status, 'status', NULL),
               if(w.intake_channel IS DISTINCT FROM s.intake_channel, 'intake_channel', NULL),
               if(w.incident_address IS DISTINCT FROM s.incident_address, 'incident_address', NULL),
               if(w.city IS DISTINCT FROM s.city, 'city', NULL)) AS differences,
           s.last_updated_at IS NOT NULL AND (w.last_updated_at IS NULL OR w.last_updated_at < s.last_updated_at)
               AS goes_back
    FROM {current_tickets} AS w LEFT JOIN stored_tickets AS s USING (complaint_id)
)
SELECT complaint_id, if(is_new, 'insert', 'update') AS change_type, if(is_new, NULL, differences) AS changed_columns,
       goes_back
FROM compared
WHERE is_new OR differences <> ''
