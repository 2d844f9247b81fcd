WITH means AS (
    SELECT station_id, obs_date, element, sum(value)::DOUBLE / count(value) AS mean
    FROM (${dated_observations}) JOIN element_catalog USING (element)
    WHERE q_flag IS NULL AND value IS NOT NULL
    GROUP BY station_id, obs_date, element
),
pairs AS (
    SELECT one.element AS x, other.element AS y, one.mean AS a, other.mean AS b
    FROM means one JOIN means other USING (station_id, obs_date)
    WHERE one.element < other.element
)
SELECT x, y, count(*) AS shared_days, ${correlation_of_a_and_b} AS pearson
FROM pairs
GROUP BY x, y
