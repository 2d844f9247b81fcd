WITH observations AS (${delivered_fields})
SELECT line_id, file_name, line,
       CASE WHEN field_count <> 8 THEN 'field_count'
            WHEN station_id IS NULL OR date_int IS NULL OR element IS NULL THEN 'missing_key'
            WHEN obs_date IS NULL THEN 'bad_date'
            WHEN value_text IS NOT NULL AND value IS NULL THEN 'bad_value' END AS reason
FROM (${dated_observations})
WHERE reason IS NOT NULL
