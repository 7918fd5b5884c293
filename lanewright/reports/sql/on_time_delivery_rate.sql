SELECT count(*) AS delivered_loads,
    count(carrier_on_time_to_delivery) AS stored_known,
    avg(100 * carrier_on_time_to_delivery::INT) AS stored_on_time_pct,
    count(delivery_date <= delivery_appointment_time) AS recomputed_known,
    avg(100 * (delivery_date <= delivery_appointment_time)::INT) AS recomputed_on_time_pct
FROM usable_loads
WHERE is_delivered
