SELECT date_int, element, count(*) AS row_count, sum(value)::BIGINT AS value_sum
FROM (${delivered_fields})
GROUP BY date_int, element
