-- A degree of latitude is more than 100 km, so stations further apart need no distance.
WITH located AS (${located_stations}),
distances AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS distance_km
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE a.station_id <> b.station_id
)
SELECT * FROM distances
WHERE distance_km <= 100
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY round(distance_km, 9), neighbour_id) <= 5
