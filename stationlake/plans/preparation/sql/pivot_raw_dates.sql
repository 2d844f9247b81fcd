SELECT station_id, date_int,
       avg(value) FILTER (element = 'TMAX') / 10 AS tmax,
       avg(value) FILTER (element = 'TMIN') / 10 AS tmin
FROM observations
WHERE q_flag IS NULL AND element IN ('TMAX', 'TMIN')
GROUP BY station_id, date_int
