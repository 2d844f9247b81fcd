WITH centred AS (
    SELECT *, year - avg(year) OVER (PARTITION BY station_id, month) AS distance
    FROM (${exact_days})
)
SELECT station_id, count(*) AS station_days,
       sum(distance * tmax) / sum(distance * distance) AS tmax_trend,
       sum(distance * tmin) / sum(distance * distance) AS tmin_trend
FROM centred
GROUP BY station_id
HAVING bool_or(distance <> 0)
