SELECT raintomorrow, rain_tomorrow_binary, count(*) AS clean_days
FROM (${clean_records})
GROUP BY raintomorrow, rain_tomorrow_binary
