WITH months AS (
    SELECT year(delivery_date)::INT AS year, month(delivery_date)::INT AS month,
    count(*) FILTER (NOT load_was_cancelled) AS delivered_loads,
    count(*) FILTER (load_was_cancelled) AS cancelled_loads,
    sum(book_price) AS total_book_price, sum(source_price) AS total_source_price,
    sum(pnl_calculated) AS total_pnl, avg(book_price) AS avg_book_price
    FROM usable_loads
    WHERE delivery_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(total_book_price) OVER () AS baseline_mean,
    quantile_cont(total_book_price::DOUBLE, 0.5) OVER () AS baseline_median,
    quantile_cont(total_book_price::DOUBLE, 0.9) OVER () AS baseline_p90
FROM months
