SELECT CASE WHEN latitude = 90 THEN 80
            WHEN latitude BETWEEN -90 AND 90 THEN try_cast(floor(latitude / 10) * 10 AS INT)
       END AS band_south,
       month, count(DISTINCT station_id) AS station_count, count(*) AS station_days,
       avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin
FROM (${station_days}) LEFT JOIN stations USING (station_id)
GROUP BY band_south, month
