SELECT row_id, rainfall, prediction, prediction - rainfall AS error
FROM (${rainfall_regression})
WHERE split = 'test' AND prediction IS NOT NULL
ORDER BY abs(error) DESC, row_id
LIMIT 10
