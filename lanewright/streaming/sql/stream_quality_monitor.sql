SELECT changed_at::DATE AS day,
    count(*) AS updates,
    count(*) FILTER (exported_at > changed_at + INTERVAL 24 HOUR) AS late_updates,
    count(*) FILTER (coalesce(id, '') = '') AS blank_ids,
    count(*) FILTER (lane_format_invalid_flag) AS invalid_lanes,
    count(*) FILTER (pickup_date > delivery_date) AS pickup_after_delivery,
    count(*) FILTER (
        load_was_cancelled AND (book_price <> 0 OR source_price <> 0 OR pnl <> 0)
        OR NOT load_was_cancelled AND 0 IN (book_price, source_price, pnl)
    ) AS price_excluded,
    count(*) FILTER (pnl IS DISTINCT FROM book_price::DECIMAL(19,2) - source_price) AS pnl_mismatches
FROM (SELECT DISTINCT * FROM parsed_rows__on__load_updates)
GROUP BY ALL
