SELECT count(*) AS rows_before,
       count(*) FILTER (fault = 'missing') AS rows_missing,
       count(*) FILTER (fault = 'impossible') AS rows_impossible,
       count(*) FILTER (fault IS NULL) AS rows_after
FROM (${screened_records})
