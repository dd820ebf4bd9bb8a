WITH source AS {silver_first_load}
SELECT * FROM source
UNION ALL
SELECT * FROM {tickets_with_durations} ANTI JOIN source USING (complaint_id)
