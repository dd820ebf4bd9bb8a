SELECT * FROM {silver_rows} WHERE complaint_id IS NOT NULL
