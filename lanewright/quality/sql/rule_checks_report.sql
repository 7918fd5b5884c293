WITH counts(check_name, severity, violations) AS (
    SELECT 'conflicting_duplicate_ids', 'warn', count(*) FROM conflicting_duplicate_ids
    UNION ALL SELECT 'raw_pickup_after_delivery', 'warn', count(*) FROM raw_pickup_after_delivery
    UNION ALL SELECT 'raw_lane_format_violations', 'warn', count(*) FROM raw_lane_format_violations
    UNION ALL SELECT 'fact_missing_mileage', 'warn', count(*) FROM fact_missing_mileage
    UNION ALL SELECT 'fact_pnl_mismatches', 'warn', count(*) FROM fact_pnl_mismatches
    UNION ALL SELECT 'outlier_rate_check', 'warn', count(*) FROM outlier_rate_check WHERE failed
    UNION ALL SELECT 'lane_mileage_spread', 'warn', count(*) FROM lane_mileage_spread_check
    UNION ALL SELECT 'fact_pickup_order', 'error', count(*) FROM build_fact_load WHERE pickup_date > delivery_date
    UNION ALL SELECT 'fact_lane_format', 'error', count(*) FROM usable_loads WHERE lane_format_invalid_flag
    UNION ALL SELECT 'outlier_flags', 'error', count(*) FROM build_fact_load
        WHERE book_price_outlier_flag AND nullif(book_price, 0) IS NULL
            OR source_price_outlier_flag AND nullif(source_price, 0) IS NULL
            OR pnl_outlier_flag AND nullif(pnl, 0) IS NULL
    UNION ALL SELECT 'outlier_bounds', 'error', count(*) FROM price_outlier_bounds
        WHERE 0 IN (book_price_n, source_price_n, pnl_n)
)
SELECT *, if(violations = 0, 'pass', severity) AS status FROM counts
