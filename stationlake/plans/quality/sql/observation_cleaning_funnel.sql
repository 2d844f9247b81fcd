WITH screened AS (
    SELECT *,
           CASE WHEN q_flag IS NOT NULL THEN 'flagged'
                WHEN element IS NULL OR element NOT IN ('TMAX', 'TMIN') THEN 'other_element'
                WHEN station_id IS NULL THEN 'no_station'
                WHEN obs_date IS NULL THEN 'bad_date'
                WHEN value IS NULL THEN 'no_value' END AS fault
    FROM (${dated_observations})
),
labelled AS (
    SELECT 1 AS reading,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN EXISTS (
                    FROM screened other
                    WHERE other.fault IS NULL AND other.station_id = own.station_id
                      AND other.date_int = own.date_int AND other.element <> own.element)
                THEN 'kept' ELSE 'unpaired' END AS outcome
    FROM screened own
)
SELECT outcome, count(reading) AS row_count
FROM (
    SELECT unnest([
        'flagged', 'other_element', 'no_station', 'bad_date', 'no_value', 'unpaired', 'kept'
    ]) AS outcome
) LEFT JOIN labelled USING (outcome)
GROUP BY outcome
