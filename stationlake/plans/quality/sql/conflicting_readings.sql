SELECT station_id, date_int, element, count(*) AS readings,
       count(DISTINCT value) AS distinct_values, count(DISTINCT s_flag) AS sources,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM observations
WHERE q_flag IS NULL AND station_id IS NOT NULL AND date_int IS NOT NULL
  AND element IS NOT NULL AND value IS NOT NULL
GROUP BY station_id, date_int, element
HAVING distinct_values > 1
