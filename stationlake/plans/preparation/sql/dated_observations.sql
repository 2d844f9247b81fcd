-- The archive, with the day that date_int names or null.
SELECT *,
       CASE WHEN regexp_full_match(date_int, '[0-9]{8}') AND date_int >= '0001'
            THEN try_strptime(date_int, '%Y%m%d')::DATE END AS obs_date
FROM observations
