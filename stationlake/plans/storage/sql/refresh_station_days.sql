WITH merged AS (${merge_feed_into_archive}),
earlier AS (${station_days}),
later AS (WITH observations AS (FROM merged) SELECT * FROM (${station_days}))
SELECT station_id, obs_date,
       CASE WHEN earlier.tmax IS NULL THEN 'insert'
            WHEN later.tmax IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       earlier.tmax AS old_tmax, earlier.tmin AS old_tmin,
       later.tmax AS new_tmax, later.tmin AS new_tmin
FROM earlier FULL JOIN later USING (station_id, obs_date)
WHERE earlier.tmax IS DISTINCT FROM later.tmax OR earlier.tmin IS DISTINCT FROM later.tmin
