WITH loads AS (
    SELECT *, (SELECT bounds FROM price_outlier_bounds AS bounds) AS b
    FROM build_fact_load JOIN build_dim_lane USING (lane_id)
),
prices AS (
    SELECT load_id, lane, load_was_cancelled,
        unnest(['book_price', 'source_price', 'pnl']) AS metric,
        unnest([book_price, source_price, pnl]) AS value,
        unnest([b.book_price_lower, b.source_price_lower, b.pnl_lower]) AS lower_bound,
        unnest([b.book_price_upper, b.source_price_upper, b.pnl_upper]) AS upper_bound,
        unnest([b.book_price_n, b.source_price_n, b.pnl_n]) AS n
    FROM loads
)
SELECT load_id, metric, value, lower_bound, upper_bound, if(value < lower_bound, 'below', 'above') AS side,
    n AS n_non_zero_used_for_bounds, lane, load_was_cancelled
FROM prices
WHERE value <> 0 AND value NOT BETWEEN lower_bound AND upper_bound
