SELECT station_id, obs_date,
       avg(temperature) FILTER (element = 'TMAX') AS tmax,
       avg(temperature) FILTER (element = 'TMIN') AS tmin
FROM (${trusted_temperatures})
GROUP BY station_id, obs_date
HAVING count(DISTINCT element) = 1
