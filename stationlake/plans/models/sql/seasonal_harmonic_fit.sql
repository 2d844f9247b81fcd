WITH training AS (
    SELECT station_id AS model, month, tmax AS y, NULL::DOUBLE AS x3,
           cos(2 * pi() * day_of_year / 365.25) AS x1, sin(2 * pi() * day_of_year / 365.25) AS x2
    FROM (${station_days})
)
SELECT model AS station_id, count(*) AS station_days, w0 AS base_level,
       w1 AS cos_coef, w2 AS sin_coef, sqrt(w1 * w1 + w2 * w2) AS amplitude,
       CASE WHEN min(y) < max(y)
            THEN 1 - avg((y - w0 - w1 * x1 - w2 * x2) ^ 2) / var_pop(y) END AS r_squared
FROM training JOIN (${three_predictor_fit}) USING (model)
GROUP BY model, w0, w1, w2
HAVING count(DISTINCT month) >= 6
