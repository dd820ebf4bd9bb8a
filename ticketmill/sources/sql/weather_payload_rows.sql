SELECT * FROM {weather_entries} WHERE variable_name <> 'time'
