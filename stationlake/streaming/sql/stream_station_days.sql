WITH standing AS (${standing_messages})
SELECT station_id, obs_date, high.value::DOUBLE / 10 AS tmax, low.value::DOUBLE / 10 AS tmin
FROM standing high JOIN standing low USING (station_id, obs_date)
WHERE high.element = 'TMAX' AND low.element = 'TMIN'
