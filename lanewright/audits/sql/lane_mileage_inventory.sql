WITH counts AS (
    SELECT lane, mileage, count(*) AS n
    FROM raw_loads
    WHERE NOT load_was_cancelled AND lane IS NOT NULL AND mileage IS NOT NULL
    GROUP BY ALL
)
SELECT lane, list(mileage ORDER BY mileage) AS mileage_values, list(n ORDER BY mileage) AS value_counts,
    count(*) AS n_values, sum(n)::BIGINT AS total_count, bool_or(mileage = 0) AS has_zero,
    (max(mileage)::DECIMAL(19,2) - min(mileage))::DECIMAL(19,2) AS spread
FROM counts
GROUP BY lane
HAVING n_values > 1
