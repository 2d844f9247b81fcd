WITH admitted AS (
    SELECT station_id, date_int, element, value, m_flag, q_flag, s_flag, obs_time
    FROM (${delivered_fields})
    WHERE field_count = 8
      AND file_name IN (SELECT file_name FROM (${delivery_row_count_check}) WHERE status = 'ok')
),
extended AS (FROM observations UNION ALL (FROM admitted EXCEPT FROM observations)),
merged AS (WITH observations AS (FROM extended) SELECT * FROM (${merge_feed_into_archive})),
counts AS (WITH observations AS (FROM merged) SELECT * FROM (${partition_archive_by_month})),
days AS (WITH observations AS (FROM merged) SELECT * FROM (${station_days}))
SELECT counts.year, counts.month, row_count, count(obs_date) AS station_days,
       avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin
FROM counts LEFT JOIN days ON counts.year = year(obs_date) AND counts.month = days.month
GROUP BY ALL
