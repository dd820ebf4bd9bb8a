SELECT * FROM {agency_performance}
