SELECT station_id, element, obs_date, value, message_id
FROM (${standing_messages})
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY station_id, element)
