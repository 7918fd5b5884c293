WITH cards AS (
    SELECT carrier_name, count(*) AS delivered_loads, count(DISTINCT lane) AS lanes,
        sum(pnl) FILTER (NOT price_analysis_exclude_flag) AS total_pnl,
        sum(source_price) FILTER (costed)::DOUBLE / sum(mileage) FILTER (costed) AS cost_per_mile,
        avg(100 * (delivery_date <= delivery_appointment_time)::INT) AS on_time_pct
    FROM (SELECT *, NOT price_analysis_exclude_flag AND source_price > 0 AND mileage > 0 AS costed FROM usable_loads)
    WHERE is_delivered AND carrier_name <> ''
    GROUP BY ALL
    HAVING delivered_loads >= 10
)
SELECT carrier_name, row_number() OVER (ORDER BY total_pnl DESC, carrier_name) AS position, * EXCLUDE (carrier_name)
FROM cards
