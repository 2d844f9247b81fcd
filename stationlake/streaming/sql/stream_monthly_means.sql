SELECT year(obs_date)::INT AS year, month(obs_date)::INT AS month, count(*) AS station_days,
       avg(a) AS avg_tmax, avg(b) AS avg_tmin, ${correlation_of_a_and_b} AS pearson
FROM (SELECT obs_date, tmax AS a, tmin AS b FROM (${stream_station_days}))
GROUP BY 1, 2
