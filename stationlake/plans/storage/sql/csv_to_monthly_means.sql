WITH observations AS (${ingest_csv_to_parquet})
SELECT * FROM (${monthly_means})
