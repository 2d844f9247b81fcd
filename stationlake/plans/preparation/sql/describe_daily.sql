WITH cells AS (
    SELECT unnest(['AvgTemp', 'AvgHumidity', 'AvgWindSpeed', 'Rainfall']) AS column_name,
           unnest([avg_temp, avg_humidity, avg_wind_speed, rainfall]) AS value
    FROM (${clean_records})
    UNION ALL
    SELECT unnest(['AvgTemp', 'AvgHumidity', 'AvgWindSpeed', 'Rainfall']), NULL
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY column_name
