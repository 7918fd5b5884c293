SELECT lane_type, nullif(avg(book_price), 0) AS avg_book_price FROM usable_loads GROUP BY ALL
