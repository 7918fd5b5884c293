WITH trials AS (
    SELECT tolerance_hours, carrier_on_time_to_pickup AS flag,
        (abs(epoch_us(pickup_date) - epoch_us(pickup_appointment_time)) <= tolerance_hours * 3.6e9) IS TRUE AS inside
    FROM (SELECT *, unnest([24, 8, 6, 4, 2]) AS tolerance_hours FROM raw_loads)
)
SELECT tolerance_hours, count(*) FILTER (inside) AS rows_within,
    avg(100 * inside::INT)::DECIMAL(18,10)::DECIMAL(5,2) AS within_pct,
    count(*) FILTER (inside AND flag) AS flag_true_within,
    count(*) FILTER (inside AND NOT flag) AS flag_false_within,
    count(*) FILTER (inside IS DISTINCT FROM flag) AS mismatches
FROM (SELECT unnest([24, 8, 6, 4, 2]) AS tolerance_hours) LEFT JOIN trials USING (tolerance_hours)
GROUP BY tolerance_hours
