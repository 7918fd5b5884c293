SELECT load_id, shipper_name, delivery_date, pickup_city, pickup_state, delivery_city, delivery_state, book_price,
    carrier_name
FROM deliveries
QUALIFY start = max(start) OVER ()
