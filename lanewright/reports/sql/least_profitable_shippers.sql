SELECT (row_number() OVER (ORDER BY sum(pnl), shipper_name))::INT AS position, shipper_name, sum(pnl) AS total_pnl
FROM usable_loads
WHERE is_delivered
GROUP BY shipper_name
QUALIFY position <= 5
