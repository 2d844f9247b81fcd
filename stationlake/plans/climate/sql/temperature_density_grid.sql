SELECT floor(tmin)::INT AS tmin_bin, floor(tmax)::INT AS tmax_bin, count(*) AS station_days
FROM (${station_days})
GROUP BY tmin_bin, tmax_bin
