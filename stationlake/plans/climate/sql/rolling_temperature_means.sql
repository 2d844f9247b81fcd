SELECT station_id, obs_date, (count(*) OVER recent)::INT AS days_present,
       avg(tmax) OVER recent AS avg_tmax, avg(tmin) OVER recent AS avg_tmin
FROM (${station_days})
WINDOW recent AS (
    PARTITION BY station_id ORDER BY obs_date
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
