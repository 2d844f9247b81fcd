-- The 16 correlations between the four columns of a table called variables.
WITH names AS (
    SELECT unnest(['TMAX', 'TMIN', 'Month', 'DayOfYear']) AS name, unnest([1, 2, 3, 4]) AS slot
),
cells AS (SELECT unnest(range(16)) AS cell),
measured AS (
    SELECT cell, ${correlation_of_a_and_b} AS corr
    FROM (
        SELECT cell, fields[cell // 4 + 1] AS a, fields[cell % 4 + 1] AS b
        FROM (
            SELECT [tmax, tmin, month, day_of_year] AS fields, unnest(range(16)) AS cell
            FROM variables
        )
    )
    GROUP BY cell
)
SELECT x.name AS x, y.name AS y, if(x.slot = y.slot, 1, corr) AS corr
FROM cells LEFT JOIN measured USING (cell)
JOIN names x ON x.slot = cell // 4 + 1
JOIN names y ON y.slot = cell % 4 + 1
