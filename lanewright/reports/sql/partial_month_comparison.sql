WITH periods AS (
    SELECT unnest(['current', 'previous_month', 'previous_year']) AS period,
        (max(start) - to_months(unnest([0, 1, 12])))::DATE AS first_day,
        day(max(day))::INT AS through_day
    FROM deliveries
    HAVING count(*) > 0
),
totals AS (
    SELECT period, strftime(first_day, '%Y-%m') AS month, through_day,
        count(load_id) AS loads, coalesce(sum(book_price), 0) AS revenue
    FROM periods LEFT JOIN deliveries ON start = first_day AND day(day) <= through_day
    GROUP BY ALL
)
SELECT earlier.*,
    100 * latest.loads / nullif(earlier.loads, 0) - 100 AS loads_growth_pct,
    100 * latest.revenue::DOUBLE / nullif(earlier.revenue, 0) - 100 AS revenue_growth_pct
FROM totals AS earlier LEFT JOIN totals AS latest
    ON latest.through_day = earlier.through_day AND latest.period = 'current' AND earlier.period <> 'current'
