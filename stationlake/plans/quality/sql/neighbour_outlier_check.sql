WITH days AS (${exact_days}),
nearby AS (
    SELECT n.station_id, d.obs_date, count(*)::INT AS neighbour_count,
           median(d.tmax) AS neighbour_median,
           list({'top': d.tmax_top, 'bottom': d.tmax_bottom} ORDER BY d.tmax) AS highs
    FROM (${station_neighbours}) n JOIN days d ON d.station_id = n.neighbour_id
    GROUP BY n.station_id, d.obs_date
    HAVING count(*) >= 3
),
middles AS (
    SELECT *, highs[(neighbour_count + 1) // 2] AS a, highs[neighbour_count // 2 + 1] AS b
    FROM nearby
)
SELECT station_id, obs_date, tmax, neighbour_count, neighbour_median
FROM days JOIN middles USING (station_id, obs_date)
WHERE abs(2 * tmax_top * a.bottom * b.bottom - (a.top * b.bottom + b.top * a.bottom) * tmax_bottom)
      > 20 * tmax_bottom * a.bottom * b.bottom
