WITH tagged AS (
    SELECT *, unnest([
        'all',
        CASE WHEN strftime(delivery_date, '%Y-%m') BETWEEN '2024-03' AND '2024-05' THEN 'spring_2024' END,
        CASE WHEN delivery_state = 'TX' THEN 'into_tx' END,
        CASE WHEN delivery_state = 'TX' AND pickup_state = 'TX' AND year(delivery_date) = 2024
            THEN 'within_tx_2024' END,
        CASE WHEN shipper_name = (
            SELECT shipper_name FROM usable_loads WHERE shipper_name <> '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ) AND carrier_name = (
            SELECT carrier_name FROM usable_loads WHERE carrier_name <> '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ) THEN 'top_partners' END
    ]) AS selection
    FROM usable_loads
)
SELECT selection,
    count(*) FILTER (NOT load_was_cancelled) AS delivered_loads,
    count(*) FILTER (load_was_cancelled) AS cancelled_loads,
    sum(book_price) AS total_book_price, sum(source_price) AS total_source_price,
    sum(pnl_calculated) AS total_pnl, avg(book_price) AS avg_book_price
FROM (VALUES ('all'), ('spring_2024'), ('into_tx'), ('within_tx_2024'), ('top_partners')) AS selections(selection)
LEFT JOIN tagged USING (selection)
GROUP BY ALL
