SELECT *, created_at::DATE AS date FROM {measured_tickets} WHERE complaint_type = 'HEAT/HOT WATER'
