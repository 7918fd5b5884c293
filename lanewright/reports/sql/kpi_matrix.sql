SELECT ['detail', 'state_total', NULL, 'grand_total'][grouping(pickup_state, equipment_type) + 1] AS row_level,
    pickup_state, equipment_type, grouping(year) = 1 AS all_years, year,
    count(*) FILTER (NOT load_was_cancelled) AS delivered_loads,
    count(*) FILTER (load_was_cancelled) AS cancelled_loads,
    sum(book_price) AS total_book_price, sum(source_price) AS total_source_price,
    sum(pnl_calculated) AS total_pnl, avg(book_price) AS avg_book_price
FROM (SELECT *, year(delivery_date)::INT AS year FROM usable_loads)
GROUP BY ROLLUP (pickup_state, equipment_type), ROLLUP (year)
HAVING count(*) > 0
