SELECT *, lag(month) OVER history AS previous_month, lag(volume) OVER history AS previous_volume,
    volume - previous_volume AS change
FROM (SELECT lane, strftime(day, '%Y-%m') AS month, count(*) AS volume FROM deliveries GROUP BY ALL)
WINDOW history AS (PARTITION BY lane ORDER BY month)
