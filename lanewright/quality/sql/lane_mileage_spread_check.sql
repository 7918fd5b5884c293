SELECT lane, count(DISTINCT mileage) AS n_values, min(mileage) AS min_mileage, max(mileage) AS max_mileage,
    (max_mileage - min_mileage)::DECIMAL(19,2) AS spread
FROM usable_loads
WHERE is_delivered AND mileage > 0
GROUP BY lane
HAVING spread > 100
