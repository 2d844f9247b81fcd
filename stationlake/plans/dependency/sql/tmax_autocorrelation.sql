WITH days AS (${station_days}),
pairs AS (
    SELECT d.station_id, lag_days, earlier.tmax AS a, CASE WHEN a IS NOT NULL THEN d.tmax END AS b
    FROM (SELECT *, unnest(range(1, 8))::INT AS lag_days FROM days) d
    LEFT JOIN days earlier
      ON earlier.station_id = d.station_id AND earlier.obs_date = d.obs_date - lag_days
)
SELECT station_id, lag_days, count(a) AS pair_count, ${correlation_of_a_and_b} AS pearson
FROM pairs
GROUP BY station_id, lag_days
