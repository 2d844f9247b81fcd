WITH days AS (${station_days}),
inconsistent AS (${temperature_consistency_check}),
runs AS (${stuck_sensor_runs}),
judged AS (
    SELECT days.tmax, days.tmin,
           CASE WHEN EXISTS (
                    FROM element_catalog
                    WHERE element = 'TMAX' AND days.tmax NOT BETWEEN min_value / 10 AND max_value / 10
                       OR element = 'TMIN' AND days.tmin NOT BETWEEN min_value / 10 AND max_value / 10
                ) THEN 1
                WHEN inverted THEN 2
                WHEN tmax_spike OR tmin_spike THEN 3
                WHEN EXISTS (
                    FROM runs
                    WHERE runs.station_id = days.station_id
                      AND days.obs_date BETWEEN start_date AND end_date
                ) THEN 4
                ELSE 5 END AS first_failure
    FROM days LEFT JOIN inconsistent USING (station_id, obs_date)
)
SELECT stage, count(tmax) AS station_days, avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin,
       CASE WHEN min(tmax) < max(tmax) AND min(tmin) < max(tmin) THEN corr(tmax, tmin) END AS pearson
FROM (VALUES (0, 'raw'), (1, 'range'), (2, 'inverted'), (3, 'spike'), (4, 'stuck')) s(applied, stage)
LEFT JOIN judged ON first_failure > applied
GROUP BY stage
