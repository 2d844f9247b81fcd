WITH training AS (SELECT 0 AS model, * FROM (${rainfall_examples}))
SELECT unnest(['AvgTemp', 'AvgHumidity', 'AvgWindSpeed', 'intercept']) AS term,
       unnest([min(w1), min(w2), min(w3), min(w0)]) AS estimate
FROM (${three_predictor_fit})
