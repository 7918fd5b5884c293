-- The active raw rows with a positive price and mileage. The rate divides whole cents, so equal ratios tie.
SELECT *, (book_price::DECIMAL(24,2) * 100)::BIGINT / (mileage::DECIMAL(24,2) * 100)::BIGINT AS rate_per_mile
FROM raw_loads
WHERE NOT load_was_cancelled AND book_price > 0 AND mileage > 0
