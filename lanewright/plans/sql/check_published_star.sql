-- The violations that dirty raw rows can cause. All other checks fire on a broken build only.
WITH fact_nulls AS (
    UNPIVOT (SELECT load_id, COLUMNS('^([a-z]+_date|(book|source)_price|pnl|mileage)$') IS NULL FROM build_fact_load)
    ON COLUMNS(* EXCLUDE load_id)
),
warnings(check_name, subject) AS (
    SELECT 'conflicting_duplicate_ids', load_id FROM conflicting_duplicate_ids
    UNION ALL SELECT 'raw_pickup_after_delivery', load_id FROM raw_pickup_after_delivery
    UNION ALL SELECT 'raw_lane_format_violations', load_id FROM raw_lane_format_violations
    UNION ALL SELECT 'fact_missing_mileage', load_id FROM fact_missing_mileage
    UNION ALL SELECT 'fact_pnl_mismatches', load_id FROM fact_pnl_mismatches
    UNION ALL SELECT 'outlier_rate_check', metric FROM outlier_rate_check WHERE failed
    UNION ALL SELECT 'lane_mileage_spread', lane FROM lane_mileage_spread_check
    UNION ALL SELECT 'fact_load.' || name || '.not_null', load_id FROM fact_nulls WHERE value
    UNION ALL SELECT 'fact_load.equipment_id.relationship', load_id FROM fact_unknown_equipment
    UNION ALL SELECT 'fact_load.book_price.accepted_range', load_id FROM build_fact_load WHERE book_price < 0
    UNION ALL SELECT DISTINCT 'stg_loads.has_mobile_app_tracking.accepted_values', 'true'
        FROM stage_loads WHERE has_mobile_app_tracking
    UNION ALL SELECT DISTINCT 'raw_loads.has_mobile_app_tracking_1.accepted_values', 'true'
        FROM raw_loads WHERE has_mobile_app_tracking_1
)
SELECT check_name, 'warn' AS severity, subject FROM warnings
UNION ALL SELECT 'outlier_bounds', 'error', NULL FROM price_outlier_bounds WHERE 0 IN (book_price_n, source_price_n, pnl_n)
