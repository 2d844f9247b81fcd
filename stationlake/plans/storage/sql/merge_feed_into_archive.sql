WITH winners AS (${winning_messages})
SELECT * FROM observations ANTI JOIN winners USING (station_id, date_int, element)
UNION ALL
SELECT station_id, date_int, element, value, m_flag, q_flag, s_flag, obs_time
FROM winners WHERE NOT withdrawn
