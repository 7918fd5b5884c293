SELECT grouping(lane) = 1 AS is_total, lane,
    count(*) FILTER (load_was_cancelled AND book_price > 0) AS cancelled_with_price,
    count(*) FILTER (NOT load_was_cancelled AND 0 IN (book_price, source_price)) AS active_zero_price
FROM raw_loads
GROUP BY ROLLUP (lane)
HAVING is_total OR cancelled_with_price + active_zero_price > 0
