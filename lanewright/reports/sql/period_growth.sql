WITH spine AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH))::DATE AS start FROM deliveries
),
months AS (
    SELECT strftime(start, '%Y-%m') AS month, count(load_id) AS loads, coalesce(sum(book_price), 0) AS revenue
    FROM spine LEFT JOIN deliveries USING (start)
    GROUP BY ALL
)
SELECT *,
    100 * loads / nullif(lag(loads, 1) OVER history, 0) - 100 AS loads_mom_pct,
    100 * loads / nullif(lag(loads, 12) OVER history, 0) - 100 AS loads_yoy_pct,
    100 * revenue::DOUBLE / nullif(lag(revenue, 1) OVER history, 0) - 100 AS revenue_mom_pct,
    100 * revenue::DOUBLE / nullif(lag(revenue, 12) OVER history, 0) - 100 AS revenue_yoy_pct
FROM months
WINDOW history AS (ORDER BY month)
