SELECT month, count(*) AS station_days, avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin
FROM (${station_days})
GROUP BY month
ORDER BY month
