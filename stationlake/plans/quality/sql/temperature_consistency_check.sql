WITH days AS (${exact_days}),
sides AS (SELECT *, unnest([obs_date - 1, obs_date + 1]) AS beside FROM days),
jumps AS (
    SELECT d.station_id, d.obs_date, d.tmax, d.tmin,
           d.tmax_top * o.tmax_bottom - o.tmax_top * d.tmax_bottom AS high_jump,
           15 * d.tmax_bottom * o.tmax_bottom AS high_limit,
           d.tmin_top * o.tmin_bottom - o.tmin_top * d.tmin_bottom AS low_jump,
           15 * d.tmin_bottom * o.tmin_bottom AS low_limit
    FROM sides d LEFT JOIN days o ON o.station_id = d.station_id AND o.obs_date = d.beside
)
SELECT station_id, obs_date, tmax, tmin, tmin > tmax AS inverted,
       2 IN (count(*) FILTER (high_jump > high_limit), count(*) FILTER (-high_jump > high_limit))
           AS tmax_spike,
       2 IN (count(*) FILTER (low_jump > low_limit), count(*) FILTER (-low_jump > low_limit))
           AS tmin_spike
FROM jumps
GROUP BY station_id, obs_date, tmax, tmin
HAVING inverted OR tmax_spike OR tmin_spike
