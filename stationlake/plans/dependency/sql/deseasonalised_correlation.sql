WITH days AS (${station_days}),
baselines AS (
    SELECT station_id, month, avg(tmax) AS high, avg(tmin) AS low,
           count(DISTINCT tmax) AS highs, count(DISTINCT tmin) AS lows
    FROM days
    GROUP BY station_id, month
)
SELECT month, count(*) AS station_days, ${correlation_of_a_and_b} AS raw_pearson,
       CASE WHEN max(highs) > 1 AND max(lows) > 1
            THEN corr(a - high, b - low) END AS anomaly_pearson
FROM (SELECT *, tmax AS a, tmin AS b FROM days) JOIN baselines USING (station_id, month)
GROUP BY month
