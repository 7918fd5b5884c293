SELECT strftime(delivery_date, '%Y-%m') AS month, shipper_name,
    count(*) FILTER (NOT load_was_cancelled) AS delivered_loads,
    count(*) FILTER (load_was_cancelled) AS cancelled_loads,
    sum(book_price) AS total_book_price, sum(source_price) AS total_source_price,
    sum(pnl_calculated) AS total_pnl, avg(book_price) AS avg_book_price
FROM usable_loads__on__merged_loads
GROUP BY ALL
