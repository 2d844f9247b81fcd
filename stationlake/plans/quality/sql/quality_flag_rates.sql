SELECT CASE grouping(element, s_flag)
           WHEN 0 THEN 'element_source' WHEN 1 THEN 'element' WHEN 2 THEN 'source' ELSE 'all'
       END AS grouped_by,
       element, s_flag, count(*) AS readings, count(q_flag) AS flagged,
       count(q_flag) / count(*) AS flagged_share
FROM observations
GROUP BY CUBE (element, s_flag)
HAVING count(*) > 0
