SELECT station_id, date_int, element, value,
       CASE WHEN unit IS NULL THEN 'unknown_element'
            WHEN value < min_value THEN 'too_low'
            WHEN value > max_value THEN 'too_high' END AS problem
FROM observations LEFT JOIN element_catalog USING (element)
WHERE q_flag IS NULL AND value IS NOT NULL AND problem IS NOT NULL
