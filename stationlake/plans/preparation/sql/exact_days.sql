-- Station-days, with each mean also as a numerator and a denominator.
SELECT *,
       tmax_top::DOUBLE / tmax_bottom::DOUBLE AS tmax,
       tmin_top::DOUBLE / tmin_bottom::DOUBLE AS tmin,
       year(obs_date)::INT AS year,
       month(obs_date)::INT AS month,
       dayofyear(obs_date)::INT AS day_of_year
FROM (
    SELECT station_id, obs_date,
           sum(value) FILTER (element = 'TMAX') AS tmax_top,
           10::HUGEINT * count(value) FILTER (element = 'TMAX') AS tmax_bottom,
           sum(value) FILTER (element = 'TMIN') AS tmin_top,
           10::HUGEINT * count(value) FILTER (element = 'TMIN') AS tmin_bottom
    FROM (${dated_observations})
    WHERE q_flag IS NULL AND station_id IS NOT NULL AND obs_date IS NOT NULL
    GROUP BY station_id, obs_date
)
WHERE tmax_bottom > 0 AND tmin_bottom > 0
