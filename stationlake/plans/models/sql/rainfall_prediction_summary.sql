WITH cells AS (
    SELECT unnest(['Rainfall', 'prediction']) AS column_name,
           unnest(if(split = 'test', [rainfall, prediction], [NULL, NULL])) AS value, test_rmse
    FROM (${rainfall_regression})
    WHERE prediction IS NOT NULL
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value, min(test_rmse) AS rmse
FROM cells
GROUP BY column_name
