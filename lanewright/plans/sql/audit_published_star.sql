WITH audits(audit, row_count, total) AS (
    SELECT 'raw_problem_rows', count(*), sum(n_problems) FROM raw_problem_lists
    UNION ALL SELECT 'fact_problem_rows', count(*), sum(n_problems) FROM fact_problem_rows
    UNION ALL SELECT 'exclusions_by_reason', count(*), sum(loads_excluded) FROM exclusions_by_reason
    UNION ALL SELECT 'lane_quality_summary', count(*), sum(mismatches_and_zeros_total) FROM lane_quality_summary
    UNION ALL SELECT 'lane_mileage_variants', count(*), sum(n_values) FROM lane_mileage_variants
    UNION ALL SELECT 'price_outlier_report', count(*), count(DISTINCT load_id) FROM price_outlier_report
    UNION ALL SELECT 'lane_price_stats', count(*), sum(book_price_n + source_price_n + pnl_n + book_per_mile_n)
        FROM lane_price_stats WHERE outliers_mode = 'exclude'
)
SELECT audit, 'exclude' AS outliers_mode, row_count, coalesce(total, 0)::BIGINT AS control_total FROM audits
