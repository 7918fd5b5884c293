WITH modes AS (
    SELECT *, unnest(['include', 'exclude']) AS outliers_mode FROM build_fact_load JOIN build_dim_lane USING (lane_id)
),
masked AS (
    SELECT outliers_mode, lane, outliers_mode = 'exclude' AS strict, price_analysis_exclude_flag AS untrusted,
        if(untrusted OR strict AND book_price_outlier_flag, NULL, nullif(book_price, 0)) AS b,
        if(untrusted OR strict AND source_price_outlier_flag, NULL, nullif(source_price, 0)) AS s,
        if(untrusted OR strict AND pnl_outlier_flag, NULL, nullif(pnl, 0)) AS p,
        if(untrusted OR strict AND book_price_outlier_flag, NULL, nullif(book_price_per_mile, 0)) AS r
    FROM modes
)
SELECT outliers_mode, lane, count(*) AS loads_total,
    count(b) AS book_price_n, min(b) AS book_price_min, max(b) AS book_price_max,
    (((sum(b) * 1000)::HUGEINT // count(b))::DECIMAL(30,0) * 0.001)::DECIMAL(18,2) AS book_price_avg,
    median(b::DECIMAL(24,4))::DECIMAL(18,2) AS book_price_median,
    count(s) AS source_price_n, min(s) AS source_price_min, max(s) AS source_price_max,
    (((sum(s) * 1000)::HUGEINT // count(s))::DECIMAL(30,0) * 0.001)::DECIMAL(18,2) AS source_price_avg,
    median(s::DECIMAL(24,4))::DECIMAL(18,2) AS source_price_median,
    count(p) AS pnl_n, min(p) AS pnl_min, max(p) AS pnl_max,
    (((sum(p) * 1000)::HUGEINT // count(p))::DECIMAL(30,0) * 0.001)::DECIMAL(18,2) AS pnl_avg,
    median(p::DECIMAL(24,4))::DECIMAL(18,2) AS pnl_median,
    count(r) AS book_per_mile_n, min(r) AS book_per_mile_min, max(r) AS book_per_mile_max,
    avg(r)::DECIMAL(30,10)::DECIMAL(18,2) AS book_per_mile_avg,
    median(r)::DECIMAL(30,10)::DECIMAL(18,2) AS book_per_mile_median
FROM masked
GROUP BY ALL
