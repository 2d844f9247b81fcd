WITH months AS (
    SELECT station_id, year, month, avg((tmax + tmin) / 2) AS temperature
    FROM (${exact_days})
    GROUP BY station_id, year, month
),
anomalies AS (
    SELECT *, temperature - avg(temperature) OVER (PARTITION BY station_id, month) AS anomaly
    FROM months
),
cells AS (
    SELECT year, month, count(*) AS stations, avg(anomaly) AS anomaly,
           floor(if(latitude = 90, 85, latitude) / 5) * 5 + 2.5 AS centre,
           floor(if(longitude = 180, -180, longitude) / 5) AS east
    FROM anomalies JOIN (${located_stations}) USING (station_id)
    GROUP BY year, month, centre, east
)
SELECT year, month, sum(stations)::BIGINT AS station_count, count(*) AS cell_count,
       sum(anomaly * cos(radians(centre))) / sum(cos(radians(centre))) AS anomaly
FROM cells
GROUP BY year, month
