SELECT message_id, station_id, sent_at,
       max(sent_at) OVER (
           PARTITION BY station_id ORDER BY message_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
FROM (${distinct_messages})
WHERE station_id IS NOT NULL
QUALIFY sent_at < newest_seen - INTERVAL 1 HOUR
