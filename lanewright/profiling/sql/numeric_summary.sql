WITH numbers AS (SELECT column_name, try_cast(value AS DECIMAL(18,2)) AS x FROM raw_cells)
SELECT column_name, count(x) AS n, count(*) FILTER (x < 0) AS negative_count, avg(x) AS mean,
    stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x::DOUBLE, 0.25) AS q1,
    quantile_cont(x::DOUBLE, 0.5) AS median, quantile_cont(x::DOUBLE, 0.75) AS q3, max(x) AS max_value
FROM raw_columns LEFT JOIN numbers USING (column_name)
WHERE column_name IN ('book_price', 'source_price', 'pnl', 'mileage', 'carrier_rating')
GROUP BY column_name
