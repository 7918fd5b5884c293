SELECT load_id,
    CASE WHEN o.load_id IS NULL THEN 'inserted' WHEN n.load_id IS NULL THEN 'removed' ELSE 'updated' END AS change,
    (load_id IN (SELECT trim(load_id, ' ') FROM load_updates)) IS TRUE AS has_update,
    o.book_price AS old_book_price, n.book_price AS new_book_price,
    o.mileage AS old_mileage, n.mileage AS new_mileage,
    o.book_price_outlier_flag::INT + o.source_price_outlier_flag::INT + o.pnl_outlier_flag::INT AS old_outlier_flags,
    n.book_price_outlier_flag::INT + n.source_price_outlier_flag::INT + n.pnl_outlier_flag::INT AS new_outlier_flags
FROM build_fact_load AS o FULL JOIN build_fact_load__on__merged_loads AS n USING (load_id)
WHERE o IS DISTINCT FROM n
