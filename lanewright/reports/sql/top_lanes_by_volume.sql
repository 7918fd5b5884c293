SELECT (row_number() OVER (ORDER BY count(*) DESC, lane))::INT AS position, lane, count(*) AS delivered_loads
FROM usable_loads
WHERE is_delivered
GROUP BY lane
QUALIFY position <= 5
