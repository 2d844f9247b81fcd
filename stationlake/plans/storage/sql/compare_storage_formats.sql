WITH observations AS (${ingest_csv_to_parquet})
SELECT unnest(['csv', 'parquet', 'orc']) AS file_format, *
FROM (
    SELECT count(*) AS pivot_rows, sum(tmax) AS tmax_sum, sum(tmin) AS tmin_sum
    FROM (${pivot_raw_dates})
)
