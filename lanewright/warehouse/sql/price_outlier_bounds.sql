WITH prices AS (
    SELECT nullif(COLUMNS(['book_price', 'source_price', 'pnl']), 0)::DECIMAL(30,8)
    FROM usable_loads
    WHERE NOT price_analysis_exclude_flag
)
SELECT 0.01::DOUBLE AS lower_quantile, 0.99::DOUBLE AS upper_quantile,
    count(book_price) AS book_price_n,
    round(quantile_cont(book_price, 0.01), 4)::DOUBLE AS book_price_lower,
    round(quantile_cont(book_price, 0.99), 4)::DOUBLE AS book_price_upper,
    count(source_price) AS source_price_n,
    round(quantile_cont(source_price, 0.01), 4)::DOUBLE AS source_price_lower,
    round(quantile_cont(source_price, 0.99), 4)::DOUBLE AS source_price_upper,
    count(pnl) AS pnl_n,
    round(quantile_cont(pnl, 0.01), 4)::DOUBLE AS pnl_lower,
    round(quantile_cont(pnl, 0.99), 4)::DOUBLE AS pnl_upper
FROM prices
