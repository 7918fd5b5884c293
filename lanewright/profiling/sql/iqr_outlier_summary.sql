WITH metrics(metric, units) AS (VALUES ('book_price', 100), ('source_price', 100), ('pnl', 100), ('rate_per_mile', 1)),
numbers AS (
    SELECT unnest(['book_price', 'source_price', 'pnl']) AS metric,
        nullif(round(unnest([book_price, source_price, pnl])::DOUBLE * 100), 0) AS x
    FROM raw_loads
    UNION ALL SELECT 'rate_per_mile', rate_per_mile FROM priced_rows
),
fences AS (
    SELECT metric, units, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lowest, q3 + 1.5 * (q3 - q1) AS highest
    FROM metrics LEFT JOIN numbers USING (metric)
    GROUP BY metric, units
)
SELECT metric, count(x) AS n_valid, (SELECT count(*) FROM raw_loads) - n_valid AS n_left_out,
    min(lowest / units) AS lower_fence, min(highest / units) AS upper_fence,
    count(*) FILTER (x NOT BETWEEN lowest AND highest) AS n_outliers,
    (100 * n_outliers / nullif(n_valid, 0))::DECIMAL(18,10)::DECIMAL(4,1) AS outlier_pct
FROM fences LEFT JOIN numbers USING (metric)
GROUP BY metric
