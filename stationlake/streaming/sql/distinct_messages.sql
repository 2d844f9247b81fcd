-- Each message once, with the day that its date_int names or null.
WITH observations AS (SELECT DISTINCT * FROM observation_feed)
SELECT * FROM (${dated_observations})
