SELECT lane, count(*) AS priced_loads, avg(book_price) AS avg_book_price
FROM usable_loads
WHERE is_delivered AND book_price <> 0
GROUP BY ALL
HAVING priced_loads >= 10
ORDER BY 3 DESC, 1
LIMIT 1
