WITH ranked AS (
    SELECT station_id, tmax AS a, tmin AS b,
           rank() OVER (PARTITION BY station_id ORDER BY tmax)
               + (count(*) OVER (PARTITION BY station_id, tmax) - 1) / 2 AS rank_a,
           rank() OVER (PARTITION BY station_id ORDER BY tmin)
               + (count(*) OVER (PARTITION BY station_id, tmin) - 1) / 2 AS rank_b
    FROM (${station_days})
)
SELECT station_id, count(*) AS station_days, ${correlation_of_a_and_b} AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(rank_a, rank_b) END AS spearman,
       CASE WHEN pearson > 0.8 THEN 'high' WHEN pearson > 0.5 THEN 'moderate' END AS conclusion
FROM ranked
GROUP BY station_id
