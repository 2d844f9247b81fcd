SELECT date_trunc('hour', sent_at) AS hour_start, s_flag, count(*) AS messages,
       count(q_flag) AS flagged, count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (station_id IS NULL OR element IS NULL OR obs_date IS NULL) AS malformed
FROM (${distinct_messages})
GROUP BY hour_start, s_flag
