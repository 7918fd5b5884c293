SELECT lane, count(*) AS loads_total,
    sum(COLUMNS('^(zero_(?:book_price|source_price|pnl|mileage)|mileage_\w+)_flag$')::INT)::BIGINT AS '\1',
    sum(zero_entry_count)::BIGINT AS zero_entries_total,
    sum(COLUMNS('^(\w+_after_\w+)_flag$')::INT)::BIGINT AS '\1',
    sum(date_order_flag_count)::BIGINT AS date_order_mismatches_total,
    sum(zero_entry_count + date_order_flag_count)::BIGINT AS mismatches_and_zeros_total,
    count(*) FILTER (zero_entry_count > 0 OR any_date_order_flag) AS loads_with_any_error,
    avg(if(zero_entry_count > 0 OR any_date_order_flag, 100, 0))::DECIMAL(18,10)::DECIMAL(5,2) AS pct_loads_with_error
FROM usable_loads
GROUP BY lane
