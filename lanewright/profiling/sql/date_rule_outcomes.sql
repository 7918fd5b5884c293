-- Which ordering rules each raw row fails; equal times fail.
SELECT (quote_date >= book_date) IS TRUE AS quote_after_book,
    (quote_date >= source_date) IS TRUE AS quote_after_source,
    (quote_date >= pickup_date) IS TRUE AS quote_after_pickup,
    (quote_date >= delivery_date) IS TRUE AS quote_after_delivery,
    (book_date >= source_date) IS TRUE AS book_after_source,
    (book_date >= pickup_date) IS TRUE AS book_after_pickup,
    (book_date >= delivery_date) IS TRUE AS book_after_delivery,
    (source_date >= pickup_date) IS TRUE AS source_after_pickup,
    (source_date >= delivery_date) IS TRUE AS source_after_delivery,
    (pickup_date >= delivery_date) IS TRUE AS pickup_after_delivery
FROM raw_loads
