WITH variables AS (
    SELECT rank() OVER (ORDER BY tmax) + (count(*) OVER (PARTITION BY tmax) - 1) / 2 AS tmax,
           rank() OVER (ORDER BY tmin) + (count(*) OVER (PARTITION BY tmin) - 1) / 2 AS tmin,
           rank() OVER (ORDER BY month) + (count(*) OVER (PARTITION BY month) - 1) / 2 AS month,
           rank() OVER (ORDER BY day_of_year) + (count(*) OVER (PARTITION BY day_of_year) - 1) / 2
               AS day_of_year
    FROM (${station_days})
)
SELECT * FROM (${correlation_cells})
