WITH means AS (
    SELECT station_id, obs_date, element, avg(value) / nullif(min(divisor), 0) AS mean
    FROM (${dated_observations}) LEFT JOIN element_catalog USING (element)
    WHERE q_flag IS NULL AND station_id IS NOT NULL AND obs_date IS NOT NULL AND value IS NOT NULL
      AND element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'WIND', 'SUNM')
    GROUP BY station_id, obs_date, element
)
SELECT station_id, obs_date,
       min(mean) FILTER (element = 'TMAX') AS tmax,
       min(mean) FILTER (element = 'TMIN') AS tmin,
       min(mean) FILTER (element = 'TAVG') AS tavg,
       min(mean) FILTER (element = 'PRCP') AS prcp,
       min(mean) FILTER (element = 'SNOW') AS snow,
       min(mean) FILTER (element = 'WIND') AS wind,
       min(mean) FILTER (element = 'SUNM') AS sunm
FROM means
GROUP BY station_id, obs_date
