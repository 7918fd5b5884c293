-- Book price and rate per mile of the priced rows in long form.
SELECT 'book_price' AS variable, book_price::DOUBLE AS value FROM priced_rows
UNION ALL
SELECT 'rate_per_mile', rate_per_mile FROM priced_rows
