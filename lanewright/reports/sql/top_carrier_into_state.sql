SELECT carrier_name, count(*) AS total_loads
FROM usable_loads
WHERE is_delivered AND delivery_state = 'TX'
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 1
