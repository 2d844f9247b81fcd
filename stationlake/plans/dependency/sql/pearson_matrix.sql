WITH variables AS (${station_days})
SELECT * FROM (${correlation_cells})
