WITH examples AS (SELECT 0 AS model, *, max(year) OVER () AS latest FROM (${rainfall_examples})),
training AS (FROM examples WHERE year < latest)
SELECT row_id, y AS rainfall, w0 + w1 * x1 + w2 * x2 + w3 * x3 AS prediction
FROM examples JOIN (${three_predictor_fit}) USING (model)
WHERE year = latest
