WITH names AS (SELECT column_name FROM (DESCRIBE observations)),
counts AS (
    SELECT column_name, text, count(*) AS n
    FROM (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM observations)
        ON COLUMNS(*) INTO NAME column_name VALUE text
    )
    GROUP BY column_name, text
)
SELECT column_name,
       (SELECT count(*) FROM observations) AS row_count,
       ((SELECT count(*) FROM observations) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(text) AS distinct_count,
       max(length(text))::INT AS max_length,
       first(text ORDER BY n DESC, text) AS top_value,
       coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
