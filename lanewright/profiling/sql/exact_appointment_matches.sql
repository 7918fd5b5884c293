SELECT carrier_on_time_to_pickup, count(*) AS row_count
FROM raw_loads
WHERE pickup_date = pickup_appointment_time
GROUP BY ALL
