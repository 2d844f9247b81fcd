WITH days AS (SELECT * FROM (${exact_days}) WHERE -90 <= tmin AND tmin <= tmax AND tmax <= 60),
placed AS (
    SELECT year, 'hottest' AS kind,
           row_number() OVER (PARTITION BY year ORDER BY tmax DESC, obs_date, station_id) AS place,
           station_id, obs_date, tmax AS temperature
    FROM days
    UNION ALL
    SELECT year, 'coldest',
           row_number() OVER (PARTITION BY year ORDER BY tmin, obs_date, station_id),
           station_id, obs_date, tmin
    FROM days
)
SELECT year, kind, place::INT AS place, station_id, obs_date, temperature, station_name, territory
FROM placed LEFT JOIN stations USING (station_id)
WHERE place <= 10
