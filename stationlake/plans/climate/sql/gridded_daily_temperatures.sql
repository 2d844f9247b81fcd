WITH points AS (
    SELECT (north + 0.5)::DOUBLE AS grid_lat, (east + 0.5)::DOUBLE AS grid_lon
    FROM range(-90, 90) a(north), range(-180, 180) b(east)
),
distances AS (
    SELECT station_id, grid_lat, grid_lon,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(grid_lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(grid_lat))
               * pow(sin(radians(grid_lon - longitude) / 2), 2)))) AS km
    FROM (${located_stations}) JOIN points ON grid_lat BETWEEN latitude - 1 AND latitude + 1
),
weights AS (SELECT *, 1 / pow(greatest(km, 1), 2) AS weight FROM distances WHERE km <= 100)
SELECT grid_lat, grid_lon, obs_date, count(*) AS station_count,
       sum(weight * tmax) / sum(weight) AS tmax, sum(weight * tmin) / sum(weight) AS tmin
FROM (${station_days}) JOIN weights USING (station_id)
GROUP BY ALL
