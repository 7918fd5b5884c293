SELECT load_id, book_price, source_price, pnl,
    count(*) OVER () AS mismatch_rows,
    (100 * mismatch_rows / (SELECT count(*) FROM raw_loads))::DECIMAL(18,10)::DECIMAL(4,1) AS mismatch_pct
FROM raw_loads
WHERE book_price IS NOT NULL AND pnl IS NOT NULL
    AND (abs(book_price::DECIMAL(24,2) - source_price - pnl) * 100000 > 1000 + abs(pnl::DECIMAL(24,2))) IS NOT FALSE
