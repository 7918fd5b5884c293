SELECT side,
    (row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'lowest', rate_per_mile, -rate_per_mile), load_id, lane, book_price
    ))::INT AS position,
    load_id, lane, book_price, mileage, rate_per_mile
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM priced_rows)
QUALIFY position <= 8
