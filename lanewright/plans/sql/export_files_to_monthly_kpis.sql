SELECT strftime(delivery_date, '%Y-%m') AS month, lane_type,
    count(*) FILTER (NOT load_was_cancelled) AS delivered_loads,
    count(*) FILTER (load_was_cancelled) AS cancelled_loads,
    sum(book_price) AS total_book_price, sum(source_price) AS total_source_price,
    sum(pnl_calculated) AS total_pnl, avg(book_price) AS avg_book_price,
    count(*) FILTER (mileage_imputed_flag) AS imputed_loads,
    count(*) FILTER (book_price_outlier_flag OR source_price_outlier_flag OR pnl_outlier_flag) AS outlier_loads,
    (SELECT least(book_price_n, source_price_n, pnl_n) > 0 FROM price_outlier_bounds__on__ingested_loads) AS published
FROM build_fact_load__on__ingested_loads JOIN build_dim_lane__on__ingested_loads USING (lane_id)
GROUP BY 1, 2
