-- The winning messages that leave a usable reading.
WITH observations AS (${winning_messages})
SELECT * FROM (${dated_observations})
WHERE NOT withdrawn AND q_flag IS NULL AND value IS NOT NULL AND obs_date IS NOT NULL
