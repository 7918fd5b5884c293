SELECT pickup_state, avg(book_price) FILTER (book_price <> 0) AS avg_book_price FROM usable_loads GROUP BY ALL
