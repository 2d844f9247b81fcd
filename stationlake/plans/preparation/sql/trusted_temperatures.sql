SELECT station_id, obs_date, element, value::DOUBLE / 10 AS temperature
FROM (${dated_observations})
WHERE q_flag IS NULL AND element IN ('TMAX', 'TMIN')
  AND station_id IS NOT NULL AND obs_date IS NOT NULL AND value IS NOT NULL
