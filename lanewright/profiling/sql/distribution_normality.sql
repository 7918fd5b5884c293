WITH deviations AS (SELECT *, value - avg(value) OVER (PARTITION BY variable) AS d FROM priced_values),
moments AS (
    SELECT variable, count(value) AS n,
        CASE WHEN min(value) < max(value) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS g1,
        CASE WHEN min(value) < max(value) THEN avg(d ** 4) / avg(d ** 2) ** 2 END AS b2,
        CASE WHEN n >= 8 THEN n::DOUBLE END AS m
    FROM (VALUES ('book_price'), ('rate_per_mile')) AS variables(variable) LEFT JOIN deviations USING (variable)
    GROUP BY variable
),
scores AS (
    SELECT *,
        g1 * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS y,
        sqrt(6 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) - 2) - 1 AS w2,
        asinh(y / sqrt(2 / (w2 - 1))) / sqrt(ln(sqrt(w2))) AS z1,
        (b2 - 3 * (m - 1) / (m + 1)) / sqrt(24 * m * (m - 2) * (m - 3) / ((m + 1) ** 2 * (m + 3) * (m + 5))) AS x,
        216 * ((m * m - 5 * m + 2) / ((m + 7) * (m + 9))) ** 2 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3)) AS beta,
        6 + 16 / beta + 8 * sqrt(beta + 4) / beta AS a,
        (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) * sqrt(4.5 * a) AS z2
    FROM moments
)
SELECT variable, n, g1 AS skewness, b2 - 3 AS excess_kurtosis,
    CASE WHEN g1 >= 0.5 THEN 'right-skewed' WHEN g1 <= -0.5 THEN 'left-skewed'
        WHEN g1 IS NOT NULL THEN 'approximately symmetric' END AS skew_label,
    CASE WHEN b2 >= 3.5 THEN 'heavier tails than normal' WHEN b2 <= 2.5 THEN 'lighter tails than normal'
        WHEN b2 IS NOT NULL THEN 'close to normal' END AS tail_label,
    z1 * z1 + z2 * z2 AS k2,
    if(exp(-k2 / 2) < 1e-300, 0, exp(-k2 / 2)) AS p_value,
    p_value < 0.05 AS reject_normality
FROM scores
