WITH days AS (${station_days}),
baselines AS (
    SELECT station_id, month, avg(tmax) AS normal_tmax,
           CASE WHEN count(DISTINCT tmax) > 1 THEN stddev_samp(tmax) END AS spread
    FROM days
    GROUP BY station_id, month
)
SELECT station_id, obs_date, tmax, normal_tmax, tmax - normal_tmax AS anomaly,
       anomaly / spread AS z_score
FROM days JOIN baselines USING (station_id, month)
