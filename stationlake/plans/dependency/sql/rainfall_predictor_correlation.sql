WITH pairs AS (
    SELECT unnest(['AvgTemp', 'AvgHumidity', 'AvgWindSpeed']) AS predictor,
           unnest([avg_temp, avg_humidity, avg_wind_speed]) AS a, rainfall AS b
    FROM (${clean_records})
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY predictor ORDER BY round(a, 6))
               + (count(*) OVER (PARTITION BY predictor, round(a, 6)) - 1) / 2 AS rank_a,
           rank() OVER (PARTITION BY predictor ORDER BY round(b, 6))
               + (count(*) OVER (PARTITION BY predictor, round(b, 6)) - 1) / 2 AS rank_b
    FROM pairs
)
SELECT predictor, ${correlation_of_a_and_b} AS pearson,
       CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b)
            THEN corr(rank_a, rank_b) END AS spearman,
       CASE WHEN pearson > 0.8 THEN 'high' WHEN pearson > 0.5 THEN 'moderate' END AS conclusion
FROM (SELECT unnest(['AvgTemp', 'AvgHumidity', 'AvgWindSpeed']) AS predictor)
LEFT JOIN ranked USING (predictor)
GROUP BY predictor
