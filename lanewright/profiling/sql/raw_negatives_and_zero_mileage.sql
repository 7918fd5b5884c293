WITH shown AS (SELECT load_id, lane, book_price, source_price, pnl, mileage, carrier_rating FROM raw_loads)
SELECT 'negative_value' AS finding, * FROM shown WHERE least(book_price, source_price, pnl, mileage, carrier_rating) < 0
UNION ALL
SELECT 'zero_mileage', * FROM shown WHERE mileage = 0
