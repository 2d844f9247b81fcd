WITH days AS (${exact_days}),
everyone AS (SELECT station_id FROM stations UNION SELECT station_id FROM days),
expected AS (
    SELECT station_id, unnest((SELECT list(DISTINCT year) FROM days)) AS year FROM everyone
)
SELECT station_id, year, station_id IN (SELECT station_id FROM stations) AS listed,
       count(obs_date) AS station_days,
       dayofyear(make_date(year, 12, 31))::INT AS expected_days,
       station_days / expected_days AS completeness
FROM expected LEFT JOIN days USING (station_id, year)
GROUP BY station_id, year
