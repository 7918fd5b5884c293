SELECT shipper_name, sum(book_price) AS total_book_price FROM usable_loads GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1
