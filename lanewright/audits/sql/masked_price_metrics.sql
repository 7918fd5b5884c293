SELECT load_id,
    if(price_analysis_exclude_flag OR book_price_outlier_flag, NULL, book_price) AS book_price,
    if(price_analysis_exclude_flag OR source_price_outlier_flag, NULL, source_price) AS source_price,
    if(price_analysis_exclude_flag OR pnl_outlier_flag, NULL, pnl) AS pnl,
    if(price_analysis_exclude_flag OR book_price_outlier_flag, NULL, book_price_per_mile) AS book_price_per_mile
FROM build_fact_load
