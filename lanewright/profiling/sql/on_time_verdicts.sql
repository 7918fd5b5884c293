-- One row per raw row and audit. A mismatch is null where the row cannot be judged.
WITH legs AS (
    SELECT load_id, lane,
        unnest(['pickup', 'delivery']) AS leg,
        unnest([pickup_date, delivery_date]) AS actual_time,
        unnest([pickup_appointment_time, delivery_appointment_time]) AS appointment_time,
        unnest([carrier_on_time_to_pickup, carrier_on_time_to_delivery]) AS stored_flag
    FROM raw_loads
)
SELECT *, leg || '_time' AS audit, stored_flag <> (actual_time <= appointment_time) AS mismatch FROM legs
UNION ALL SELECT *, leg || '_day', stored_flag <> (actual_time::DATE <= appointment_time::DATE) FROM legs
UNION ALL SELECT *, 'pickup_24h', stored_flag IS DISTINCT FROM (
        (actual_time BETWEEN appointment_time - INTERVAL 24 HOUR AND appointment_time + INTERVAL 24 HOUR) IS TRUE
    )
    FROM legs WHERE leg = 'pickup'
UNION ALL SELECT load_id, lane, NULL, NULL, NULL, carrier_on_time_overall, 'overall',
        (carrier_on_time_overall AND false IN (carrier_on_time_to_pickup, carrier_on_time_to_delivery)) IS TRUE
    FROM raw_loads
