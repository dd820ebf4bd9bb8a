SELECT * FROM {silver_rows} QUALIFY bool_and(complaint_id IS NOT NULL) OVER ()
