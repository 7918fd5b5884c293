WITH busiest AS (
    SELECT shipper_name AS name FROM usable_loads WHERE is_delivered GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT shipper_name, strftime(start, '%Y-%m') AS month, count(*) AS volume,
    count(*) - lag(count(*)) OVER (ORDER BY start) AS change
FROM deliveries SEMI JOIN busiest ON shipper_name IS NOT DISTINCT FROM name
GROUP BY shipper_name, start
