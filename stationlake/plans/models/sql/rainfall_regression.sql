WITH examples AS (SELECT 0 AS model, * FROM (${rainfall_examples})),
training AS (FROM examples WHERE split = 'train'),
scored AS (
    SELECT row_id, y AS rainfall, rain_tomorrow_binary, split,
           w0 + w1 * x1 + w2 * x2 + w3 * x3 AS prediction
    FROM examples LEFT JOIN (${three_predictor_fit}) USING (model)
)
SELECT *, sqrt(avg((rainfall - prediction) ^ 2) FILTER (split = 'test') OVER ()) AS test_rmse
FROM scored
