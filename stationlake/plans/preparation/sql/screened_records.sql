-- Daily records with their averages, and the reason to drop them if there is one.
SELECT *,
       CASE WHEN avg_temp IS NULL OR isnan(avg_temp) OR rainfall IS NULL OR isnan(rainfall)
                 OR avg_humidity IS NULL OR avg_wind_speed IS NULL THEN 'missing'
            WHEN avg_humidity < 0 OR avg_humidity > 100 THEN 'impossible' END AS fault
FROM (
    SELECT *,
           (mintemp + maxtemp) / 2 AS avg_temp,
           (humidity9am::DOUBLE + humidity3pm) / 2 AS avg_humidity,
           (windspeed9am::DOUBLE + windspeed3pm) / 2 AS avg_wind_speed,
           CASE WHEN raintomorrow = 'Yes' THEN 1 ELSE 0 END AS rain_tomorrow_binary
    FROM daily_weather
)
