SELECT * FROM {borough_metrics}
