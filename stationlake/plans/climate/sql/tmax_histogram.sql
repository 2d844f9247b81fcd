WITH spanned AS (
    SELECT tmax_top, tmax_bottom,
           min({'tmax': tmax, 'top': tmax_top, 'bottom': tmax_bottom}) OVER () AS low,
           max({'tmax': tmax, 'top': tmax_top, 'bottom': tmax_bottom}) OVER () AS high
    FROM (${exact_days})
),
placed AS (
    SELECT 1 AS day,
           least(30, 1 + coalesce(
               30 * (tmax_top * low.bottom - low.top * tmax_bottom) * high.bottom
               // nullif((high.top * low.bottom - low.top * high.bottom) * tmax_bottom, 0), 0)
           )::INT AS bin
    FROM spanned
),
bins AS (
    SELECT 30 * low.top * high.bottom AS lowest,
           high.top * low.bottom - low.top * high.bottom AS width,
           30 * low.bottom * high.bottom AS bottom,
           unnest(range(1, 31))::INT AS bin
    FROM (SELECT DISTINCT low, high FROM spanned)
)
SELECT bin, (lowest + width * (bin - 1)) / bottom AS lower_edge,
       (lowest + width * bin) / bottom AS upper_edge, count(day) AS station_days
FROM bins LEFT JOIN placed USING (bin)
GROUP BY bin, lowest, width, bottom
