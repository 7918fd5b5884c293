SELECT *, lag(month) OVER history AS previous_month, lag(revenue) OVER history AS previous_revenue,
    revenue - previous_revenue AS change
FROM (SELECT shipper_name, strftime(day, '%Y-%m') AS month, sum(book_price) AS revenue FROM deliveries GROUP BY ALL)
WINDOW history AS (PARTITION BY shipper_name ORDER BY month)
