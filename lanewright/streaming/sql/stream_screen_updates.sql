WITH medians AS (
    SELECT DISTINCT pickup_city, pickup_state, delivery_city, delivery_state, lane_median_mileage AS middle
    FROM stage_loads JOIN enrich_loads USING (load_id)
    WHERE NOT lane_format_invalid_flag
),
updates AS (
    SELECT DISTINCT *, (SELECT bounds FROM price_outlier_bounds AS bounds) AS b
    FROM parsed_rows__on__load_updates
    WHERE id <> ''
),
prices(update_id, alert, load_id, value, lowest, highest) AS (
    SELECT update_id, 'book_price', id, book_price, b.book_price_lower, b.book_price_upper FROM updates
    UNION ALL SELECT update_id, 'source_price', id, source_price, b.source_price_lower, b.source_price_upper
        FROM updates
    UNION ALL SELECT update_id, 'pnl', id, pnl, b.pnl_lower, b.pnl_upper FROM updates
)
SELECT update_id, alert, load_id, value, if(value < lowest, lowest, highest) AS yardstick
FROM prices
WHERE value <> 0 AND value NOT BETWEEN lowest AND highest
UNION ALL
SELECT update_id, 'mileage', id, mileage, middle::DOUBLE
FROM updates JOIN medians USING (pickup_city, pickup_state, delivery_city, delivery_state)
WHERE NOT load_was_cancelled AND mileage > 0 AND abs(mileage::DECIMAL(19,2) - middle) > 100
