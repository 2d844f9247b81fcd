WITH counted AS (SELECT file_name, count(*) AS lines FROM observation_lines GROUP BY file_name)
SELECT file_name, declared_lines, coalesce(lines, 0) AS found_lines,
       CASE WHEN announced_at IS NULL THEN 'unannounced'
            WHEN declared_lines = found_lines THEN 'ok'
            WHEN lines IS NULL THEN 'missing'
            WHEN declared_lines IS NULL THEN 'undeclared'
            WHEN lines < declared_lines THEN 'short'
            ELSE 'long' END AS status
FROM deliveries FULL JOIN counted USING (file_name)
