SELECT station_id, date_int, element, value, m_flag, q_flag, s_flag, obs_time
FROM (${delivered_fields})
