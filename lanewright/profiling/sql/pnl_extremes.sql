SELECT side,
    (row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'loss', pnl, -pnl), load_id, lane, book_price, source_price, mileage
    ))::INT AS position,
    load_id, lane, book_price, source_price, pnl, mileage
FROM (SELECT *, unnest(['loss', 'gain']) AS side FROM raw_loads WHERE pnl IS NOT NULL)
QUALIFY position <= 5
