WITH choices AS (
    SELECT *, unnest([
        'AvgTemp', 'AvgHumidity', 'AvgWindSpeed', 'AvgTemp+AvgHumidity', 'AvgTemp+AvgWindSpeed',
        'AvgHumidity+AvgWindSpeed', 'AvgTemp+AvgHumidity+AvgWindSpeed'
    ]) AS predictors
    FROM (${rainfall_examples})
    WHERE year IS NOT NULL
),
trials AS (
    SELECT predictors, held_out_year, year, predictors || held_out_year AS model, y,
           CASE WHEN contains(predictors, 'Temp') THEN x1 END AS x1,
           CASE WHEN contains(predictors, 'Humidity') THEN x2 END AS x2,
           CASE WHEN contains(predictors, 'Wind') THEN x3 END AS x3
    FROM (SELECT *, unnest((SELECT list(DISTINCT year) FROM choices)) AS held_out_year FROM choices)
),
training AS (FROM trials WHERE year <> held_out_year)
SELECT predictors, held_out_year, count(*) AS test_days,
       sqrt(avg((y - w0 - w1 * coalesce(x1, 0) - w2 * coalesce(x2, 0) - w3 * coalesce(x3, 0)) ^ 2))
           AS rmse
FROM trials LEFT JOIN (${three_predictor_fit}) USING (model)
WHERE year = held_out_year
GROUP BY predictors, held_out_year
