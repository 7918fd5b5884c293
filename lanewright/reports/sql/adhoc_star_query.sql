SELECT shipper_name, delivery_state_name, count(*) AS loads, sum(book_price) AS total_book_price
FROM refresh_report_extract
WHERE is_delivered
GROUP BY ALL
ORDER BY 3 DESC, 1, 2
LIMIT 200
