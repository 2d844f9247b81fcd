WITH readings AS (
    SELECT month, unnest(['TMAX', 'TMIN']) AS element, unnest([tmax, tmin]) AS temperature
    FROM (${station_days})
),
months AS (
    SELECT month, element, count(*) AS station_days, list_sort(list(temperature)) AS ascending,
           unnest([1, 5, 25, 50, 75, 95, 99]) AS percentile
    FROM readings
    GROUP BY month, element
)
SELECT month, element, percentile, station_days,
       ascending[(percentile * station_days + 99) // 100] AS temperature
FROM months
