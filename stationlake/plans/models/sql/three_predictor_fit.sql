-- Least squares of y on x1, x2 and x3 by Cramer's rule, for each model in a table called training.
-- A predictor that is null throughout is left out. A model without a unique fit gets no row.
WITH moments AS (
    SELECT model, avg(y) AS my,
           coalesce(avg(x1), 0) AS m1, coalesce(avg(x2), 0) AS m2, coalesce(avg(x3), 0) AS m3,
           coalesce(var_pop(x1), 1) AS a, coalesce(var_pop(x2), 1) AS d,
           coalesce(var_pop(x3), 1) AS f, coalesce(covar_pop(x1, x2), 0) AS b,
           coalesce(covar_pop(x1, x3), 0) AS c, coalesce(covar_pop(x2, x3), 0) AS e,
           coalesce(covar_pop(x1, y), 0) AS p, coalesce(covar_pop(x2, y), 0) AS q,
           coalesce(covar_pop(x3, y), 0) AS r
    FROM training
    GROUP BY model
),
solvable AS (
    SELECT *, a * (d * f - e * e) - b * (b * f - e * c) + c * (b * e - d * c) AS det
    FROM moments
    WHERE det > 1e-12 * a * d * f AND least(a, d, f) > 1e-20
)
SELECT model,
       (p * (d * f - e * e) - b * (q * f - e * r) + c * (q * e - d * r)) / det AS w1,
       (a * (q * f - e * r) - p * (b * f - e * c) + c * (b * r - q * c)) / det AS w2,
       (a * (d * r - q * e) - b * (b * r - q * c) + p * (b * e - d * c)) / det AS w3,
       my - w1 * m1 - w2 * m2 - w3 * m3 AS w0
FROM solvable
