SELECT * FROM observation_feed
WHERE station_id IS NOT NULL AND date_int IS NOT NULL AND element IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, date_int, element ORDER BY sent_at DESC, message_id DESC) = 1
