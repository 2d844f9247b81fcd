WITH labelled AS (
    SELECT file_name,
           CASE WHEN station_id IS NULL OR date_int IS NULL OR element IS NULL THEN 'unkeyed'
                WHEN NOT EXISTS (
                    FROM observations o
                    WHERE o.station_id = d.station_id AND o.date_int = d.date_int
                      AND o.element = d.element) THEN 'new'
                WHEN EXISTS (
                    FROM observations o
                    WHERE o.station_id = d.station_id AND o.date_int = d.date_int
                      AND o.element = d.element AND o.value IS NOT DISTINCT FROM d.value
                      AND o.q_flag IS NOT DISTINCT FROM d.q_flag) THEN 'same'
                ELSE 'changed' END AS outcome
    FROM (${delivered_fields}) d
)
SELECT file_name,
       count(*) FILTER (outcome = 'unkeyed') AS unkeyed_rows,
       count(*) FILTER (outcome = 'new') AS new_rows,
       count(*) FILTER (outcome = 'same') AS same_rows,
       count(*) FILTER (outcome = 'changed') AS changed_rows
FROM labelled
GROUP BY file_name
