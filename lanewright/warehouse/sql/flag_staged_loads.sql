SELECT load_id,
    (quote_date > book_date) IS TRUE AS quote_after_book_flag,
    (quote_date > source_date) IS TRUE AS quote_after_source_flag,
    (quote_date > pickup_date) IS TRUE AS quote_after_pickup_flag,
    (quote_date > delivery_date) IS TRUE AS quote_after_delivery_flag,
    (book_date > source_date) IS TRUE AS book_after_source_flag,
    (book_date > pickup_date) IS TRUE AS book_after_pickup_flag,
    (book_date > delivery_date) IS TRUE AS book_after_delivery_flag,
    (source_date > pickup_date) IS TRUE AS source_after_pickup_flag,
    (source_date > delivery_date) IS TRUE AS source_after_delivery_flag,
    (pickup_date > delivery_date) IS TRUE AS pickup_after_delivery_flag,
    list_sum([
        quote_after_book_flag, quote_after_source_flag, quote_after_pickup_flag, quote_after_delivery_flag,
        book_after_source_flag, book_after_pickup_flag, book_after_delivery_flag,
        source_after_pickup_flag, source_after_delivery_flag, pickup_after_delivery_flag
    ]::INT[])::INT AS date_order_flag_count,
    date_order_flag_count > 0 AS any_date_order_flag,
    (book_price = 0) IS TRUE AS zero_book_price_flag,
    (source_price = 0) IS TRUE AS zero_source_price_flag,
    (pnl = 0) IS TRUE AS zero_pnl_flag,
    (mileage = 0) IS TRUE AS zero_mileage_flag,
    list_sum([zero_book_price_flag, zero_source_price_flag, zero_pnl_flag, zero_mileage_flag]::INT[])::INT
        AS zero_entry_count,
    (NOT load_was_cancelled AND mileage = 0) IS TRUE AS zero_mileage_active_flag,
    (load_was_cancelled AND (book_price <> 0 OR source_price <> 0 OR pnl <> 0)) IS TRUE AS cancelled_nonzero_price_flag,
    (NOT load_was_cancelled AND 0 IN (book_price, source_price, pnl)) IS TRUE AS zero_price_active_flag,
    cancelled_nonzero_price_flag OR zero_price_active_flag AS price_analysis_exclude_flag,
    (book_price::DECIMAL(19,2) - source_price)::DECIMAL(19,2) AS pnl_calculated,
    pnl IS DISTINCT FROM pnl_calculated AS pnl_mismatch_flag
FROM stage_loads
