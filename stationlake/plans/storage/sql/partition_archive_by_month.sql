SELECT year(obs_date)::INT AS year, month(obs_date)::INT AS month, count(*) AS row_count,
       count(DISTINCT station_id) AS station_count, sum(value)::BIGINT AS value_sum
FROM (${dated_observations})
GROUP BY 1, 2
