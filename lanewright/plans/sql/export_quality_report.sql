SELECT 'total_rows' AS finding, total_rows AS n FROM duplicate_summary__on__ingested_loads
UNION ALL SELECT 'surplus_rows', surplus_rows FROM duplicate_summary__on__ingested_loads
UNION ALL SELECT 'surplus_ids', surplus_ids FROM duplicate_summary__on__ingested_loads
UNION ALL SELECT 'constant_columns', count(*) FROM profile_raw_loads__on__ingested_loads WHERE is_constant
UNION ALL SELECT 'columns_with_nulls', count(*) FROM profile_raw_loads__on__ingested_loads WHERE missing_count > 0
UNION ALL SELECT 'lane_pattern', coalesce(sum(row_count), 0)::BIGINT FROM lane_pattern_violations__on__ingested_loads
UNION ALL SELECT 'carrier_conflicts', count(*) FROM carrier_attribute_conflicts__on__ingested_loads
UNION ALL SELECT 'pnl_mismatch', count(*) FROM pnl_tolerance_audit__on__ingested_loads
UNION ALL SELECT 'lanes_with_several_mileages', count(*) FROM lane_mileage_inventory__on__ingested_loads
UNION ALL SELECT 'negative_value', count(*) FROM raw_negatives_and_zero_mileage__on__ingested_loads
    WHERE finding = 'negative_value'
UNION ALL SELECT 'zero_mileage', count(*) FROM ingested_loads WHERE mileage = 0
UNION ALL SELECT 'active_zero_price', active_zero_price FROM price_status_audit__on__ingested_loads WHERE is_total
UNION ALL SELECT 'date_anomaly', failures FROM date_rule_failures__on__ingested_loads WHERE rule = 'any'
UNION ALL SELECT 'overall_on_time', mismatches FROM on_time_flag_audit__on__ingested_loads WHERE audit = 'overall'
UNION ALL SELECT 'book_price_outliers', n_outliers FROM iqr_outlier_summary__on__ingested_loads
    WHERE metric = 'book_price'
