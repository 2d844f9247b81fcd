WITH training AS (
    SELECT station_id AS model, * FROM (${rainfall_examples}) WHERE station_id IS NOT NULL
)
SELECT station_id, count(*) AS clean_days, w0 AS intercept,
       w1 AS temp_coef, w2 AS humidity_coef, w3 AS wind_coef,
       sqrt(avg((y - w0 - w1 * x1 - w2 * x2 - w3 * x3) ^ 2)) AS rmse
FROM training LEFT JOIN (${three_predictor_fit}) USING (model)
GROUP BY station_id, w0, w1, w2, w3
HAVING count(*) >= 30
