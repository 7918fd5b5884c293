WITH loads AS (SELECT *, (SELECT bounds FROM price_outlier_bounds AS bounds) AS b FROM usable_loads)
SELECT load_id, shipper_id, carrier_id, lane_id, equipment_id,
    quote_date, book_date, source_date, pickup_date, delivery_date,
    book_price, source_price, pnl, pnl_calculated, mileage,
    book_price::DOUBLE / nullif(mileage, 0) AS book_price_per_mile,
    sourcing_channel, load_booked_autonomously, load_sourced_autonomously, load_was_cancelled, is_delivered,
    zero_book_price_flag, zero_source_price_flag, zero_pnl_flag, zero_mileage_flag,
    mileage_imputed_flag, mileage_unresolved_flag, pnl_mismatch_flag,
    cancelled_nonzero_price_flag, zero_price_active_flag, price_analysis_exclude_flag,
    (nullif(book_price, 0) BETWEEN b.book_price_lower AND b.book_price_upper) IS FALSE AS book_price_outlier_flag,
    (nullif(source_price, 0) BETWEEN b.source_price_lower AND b.source_price_upper) IS FALSE
        AS source_price_outlier_flag,
    (nullif(pnl, 0) BETWEEN b.pnl_lower AND b.pnl_upper) IS FALSE AS pnl_outlier_flag,
    zero_entry_count
FROM loads
