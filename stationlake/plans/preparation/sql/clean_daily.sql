SELECT row_id, avg_temp, avg_humidity, avg_wind_speed, rainfall, rain_tomorrow_binary
FROM (${clean_records})
