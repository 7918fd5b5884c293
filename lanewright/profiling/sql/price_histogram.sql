WITH ranges AS (
    SELECT variable, count(*) AS n, min(value) AS lowest, (max(value) - min(value)) / 60 AS width,
        avg(value) AS mean, stddev_samp(value) AS deviation
    FROM priced_values
    GROUP BY variable
    HAVING width > 0
),
counts AS (
    SELECT variable, least(floor(round((value - lowest) / width, 11)) + 1, 60) AS bin, count(*) AS filled
    FROM priced_values JOIN ranges USING (variable)
    GROUP BY ALL
),
bins AS (
    SELECT *, exp(-(((lowest + (bin - 0.5) * width - mean) / deviation) ** 2) / 2) / deviation / sqrt(2 * pi()) AS curve
    FROM (SELECT *, unnest(range(1, 61)) AS bin FROM ranges)
)
SELECT variable, bin::INT AS bin, lowest + (bin - 1) * width AS bin_lower, lowest + bin * width AS bin_upper,
    coalesce(filled, 0) AS row_count, row_count / (n * width) AS density, if(curve < 1e-300, 0, curve) AS normal_density
FROM bins LEFT JOIN counts USING (variable, bin)
