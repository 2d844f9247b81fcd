WITH amounts AS (
    SELECT station_id, obs_date, year(obs_date)::INT AS year, avg(value) / 10 AS amount
    FROM (${dated_observations})
    WHERE element = 'PRCP' AND q_flag IS NULL AND value >= 0
      AND station_id IS NOT NULL AND obs_date IS NOT NULL
    GROUP BY station_id, obs_date
),
windowed AS (
    SELECT *, CASE WHEN count(*) OVER five = 5 THEN sum(amount) OVER five END AS five_days,
           obs_date - row_number() OVER (
               PARTITION BY station_id, year, amount < 1 ORDER BY obs_date)::INT AS spell
    FROM amounts
    WINDOW five AS (
        PARTITION BY station_id, year ORDER BY obs_date
        RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND CURRENT ROW)
),
measured AS (
    SELECT *, count(*) FILTER (amount < 1) OVER (PARTITION BY station_id, year, spell) AS dry_days
    FROM windowed
)
SELECT station_id, year, count(*) AS days_reported, sum(amount) AS total_mm,
       max(amount) AS max_day_mm, max(five_days) AS max_five_day_mm,
       max(dry_days)::INT AS longest_dry_spell
FROM measured
GROUP BY station_id, year
