WITH months AS (
    SELECT station_id, year, month, count(*) AS station_days,
           avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin,
           max(tmax) AS highest_tmax, min(tmin) AS lowest_tmin
    FROM (${exact_days})
    GROUP BY station_id, year, month
)
SELECT m.*, m.avg_tmax - earlier.avg_tmax AS tmax_change
FROM months m LEFT JOIN months earlier
  ON earlier.station_id = m.station_id AND earlier.month = m.month AND earlier.year = m.year - 1
