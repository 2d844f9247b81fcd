SELECT * FROM (${screened_records}) WHERE fault IS NULL
