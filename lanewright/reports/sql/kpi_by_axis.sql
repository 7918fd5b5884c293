WITH axes AS (
    SELECT load_was_cancelled, book_price, source_price, pnl_calculated,
        'all' AS "none", carrier_name, shipper_name, equipment_type, lane, pickup_state, delivery_state, pickup_city,
        delivery_city, year(delivery_date)::VARCHAR AS year, month(delivery_date)::VARCHAR AS month
    FROM usable_loads
)
SELECT axis, axis_value,
    count(*) FILTER (NOT load_was_cancelled) AS delivered_loads,
    count(*) FILTER (load_was_cancelled) AS cancelled_loads,
    sum(book_price) AS total_book_price, sum(source_price) AS total_source_price,
    sum(pnl_calculated) AS total_pnl, avg(book_price) AS avg_book_price
FROM axes UNPIVOT INCLUDE NULLS (
    axis_value FOR axis IN (COLUMNS(* EXCLUDE (load_was_cancelled, book_price, source_price, pnl_calculated)))
)
GROUP BY ALL
