SELECT station_id, previous + 1 AS gap_start, obs_date - 1 AS gap_end,
       (obs_date - previous - 1)::INT AS missing_days
FROM (
    SELECT *, lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS previous
    FROM (${station_days})
)
WHERE missing_days > 0
