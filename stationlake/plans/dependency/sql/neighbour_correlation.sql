WITH days AS (${station_days}),
neighbours AS (${station_neighbours}),
pairs AS (
    SELECT n.station_id, n.neighbour_id, own.tmax AS a, other.tmax AS b
    FROM neighbours n
    JOIN days own ON own.station_id = n.station_id
    JOIN days other ON other.station_id = n.neighbour_id AND other.obs_date = own.obs_date
)
SELECT station_id, neighbour_id, distance_km, count(a) AS shared_days,
       ${correlation_of_a_and_b} AS pearson
FROM neighbours LEFT JOIN pairs USING (station_id, neighbour_id)
GROUP BY station_id, neighbour_id, distance_km
