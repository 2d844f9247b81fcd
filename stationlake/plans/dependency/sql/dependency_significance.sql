WITH days AS (${station_days}),
pairs AS (
    SELECT station_id, tmax AS a, unnest(['TMIN', 'Month']) AS y, unnest([tmin, month]) AS b FROM days
),
names AS (SELECT unnest(['TMIN', 'Month']) AS y),
omissions AS (FROM names, (SELECT DISTINCT station_id AS omitted FROM days UNION ALL SELECT NULL)),
correlations AS (
    SELECT omissions.y, omitted,
           CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
    FROM omissions
    LEFT JOIN pairs ON pairs.y = omissions.y AND station_id IS DISTINCT FROM omitted
    GROUP BY ALL
)
SELECT 'TMAX' AS x, y, count(omitted) AS station_count,
       max(r) FILTER (omitted IS NULL) AS pearson,
       CASE WHEN count(r) = count(*)
            THEN sqrt((station_count - 1) * var_pop(r) FILTER (omitted IS NOT NULL))
       END AS standard_error,
       abs(pearson) > 1.96 * standard_error AS significant
FROM correlations
GROUP BY y
