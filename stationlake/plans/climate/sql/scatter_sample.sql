SELECT station_id, obs_date, tmin, tmax
FROM (SELECT *, md5('42:' || station_id || ':' || obs_date) AS digest FROM (${station_days}))
WHERE ('0x' || digest[:8])::BIGINT < 0.1 * 4294967296
ORDER BY digest
LIMIT 5000
