WITH days AS (${exact_days}),
spans AS (
    SELECT *, lead(obs_date) OVER record - obs_date AS span,
           lead(tmax) OVER record AS next_tmax, lead(tmin) OVER record AS next_tmin
    FROM days
    WINDOW record AS (PARTITION BY station_id ORDER BY obs_date)
)
SELECT station_id, obs_date + step AS obs_date,
       tmax + (next_tmax - tmax) * step / span AS tmax,
       tmin + (next_tmin - tmin) * step / span AS tmin,
       (span - 1)::INT AS gap_days
FROM spans JOIN (VALUES (1), (2), (3)) AS steps(step) ON step < span
WHERE span <= 4
