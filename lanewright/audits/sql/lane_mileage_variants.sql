SELECT lane,
    list(mileage ORDER BY mileage) FILTER (mileage <> 0) AS mileage_values,
    list(n ORDER BY mileage) FILTER (mileage <> 0) AS value_counts,
    len(mileage_values) AS n_values, sum(n)::BIGINT AS total_count, bool_or(mileage = 0) AS has_zero,
    (mileage_values[-1]::DECIMAL(19,2) - mileage_values[1])::DECIMAL(19,2) AS spread
FROM (SELECT lane, mileage, count(*) AS n FROM usable_loads WHERE is_delivered AND mileage IS NOT NULL GROUP BY ALL)
GROUP BY lane
HAVING spread > 100
