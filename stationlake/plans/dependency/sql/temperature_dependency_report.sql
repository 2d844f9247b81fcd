SELECT x, y, (SELECT count(*) FROM (${station_days})) AS station_days,
       round(linear.corr, 4) AS pearson, round(ranked.corr, 4) AS spearman,
       CASE WHEN y = 'Month' THEN NULL
            WHEN linear.corr > 0.8 THEN 'high'
            WHEN linear.corr > 0.5 THEN 'moderate' END AS conclusion
FROM (${pearson_matrix}) linear JOIN (${spearman_matrix}) ranked USING (x, y)
WHERE x = 'TMAX' AND y IN ('TMIN', 'Month')
