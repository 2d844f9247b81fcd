WITH records AS (
    SELECT station_id, element, month(obs_date) AS month,
           if(element = 'TMAX', max(temperature), min(temperature)) AS record_temperature
    FROM (${trusted_temperatures})
    GROUP BY 1, 2, 3
),
live AS (
    SELECT *, month(obs_date) AS month, value::DOUBLE / 10 AS temperature
    FROM (${distinct_messages})
    WHERE NOT withdrawn AND q_flag IS NULL
)
SELECT message_id, station_id, obs_date, element, temperature, record_temperature
FROM live JOIN records USING (station_id, element, month)
WHERE if(element = 'TMAX', temperature > record_temperature, temperature < record_temperature)
