WITH counts AS (
    SELECT trim(lane, ' ' || chr(9)) AS lane, mileage, count(*) AS n
    FROM (SELECT DISTINCT * FROM raw_loads)
    WHERE load_was_cancelled IS NOT TRUE AND mileage > 0
    GROUP BY 1, 2
)
SELECT lane, count(*) AS n_values, min(mileage) AS min_mileage, max(mileage) AS max_mileage,
    (max_mileage - min_mileage)::DECIMAL(19,2) AS spread,
    list(mileage ORDER BY mileage) AS mileage_values, list(n ORDER BY mileage) AS value_counts
FROM counts
WHERE lane <> ''
GROUP BY lane
HAVING spread > 100
